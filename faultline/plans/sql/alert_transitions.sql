-- Alerts raised and cleared per minute between the first and last minute with stage rows.
WITH {{cascade}},
s AS (SELECT DISTINCT tick, kind, CASE WHEN kind IN ('room', 'isp') THEN grp ELSE member END AS subject FROM verdicts),
b AS (SELECT min(tick) AS lo, max(tick) AS hi FROM part),
raised AS (SELECT s.tick, s.kind, s.subject, 'raised' AS change FROM s
           WHERE NOT EXISTS (SELECT 1 FROM s p WHERE p.kind = s.kind AND p.subject = s.subject AND p.tick = s.tick - 1)),
cleared AS (SELECT s.tick + 1 AS tick, s.kind, s.subject, 'cleared' AS change FROM s
            WHERE NOT EXISTS (SELECT 1 FROM s n WHERE n.kind = s.kind AND n.subject = s.subject AND n.tick = s.tick + 1))
SELECT c.* FROM (SELECT * FROM raised UNION ALL SELECT * FROM cleared) c, b WHERE c.tick BETWEEN b.lo AND b.hi
