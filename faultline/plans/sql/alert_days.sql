-- Daily blamed subjects, blamed minutes and verdict rows per kind.
WITH {{cascade}},
s AS (SELECT DATE '1970-01-01' + CAST(tick // 1440 AS INTEGER) AS day, kind, tick,
             CASE WHEN kind IN ('room', 'isp') THEN grp ELSE member END AS subject FROM verdicts)
SELECT day, kind, CAST(count(DISTINCT subject) AS BIGINT) AS n_subjects,
       CAST(count(DISTINCT (tick, subject)) AS BIGINT) AS n_subject_ticks, CAST(count(*) AS BIGINT) AS n_rows
FROM s GROUP BY day, kind
