-- The verdicts of the four hours starting at the midpoint of the data.
WITH {{cascade}},
b AS (SELECT (min(tick) + max(tick)) // 2 AS a, least(max(tick), (min(tick) + max(tick)) // 2 + 239) AS z FROM part)
SELECT v.tick, v.kind, v.member, v.grp FROM verdicts v, b WHERE v.tick BETWEEN b.a AND b.z
