-- Runs of consecutive blamed minutes per kind and subject.
WITH {{cascade}},
s AS (SELECT DISTINCT tick, kind, CASE WHEN kind IN ('room', 'isp') THEN grp ELSE member END AS subject FROM verdicts),
i AS (SELECT *, tick - row_number() OVER (PARTITION BY kind, subject ORDER BY tick) AS island FROM s)
SELECT kind, subject, min(tick) AS first_tick, max(tick) AS last_tick, max(tick) - min(tick) + 1 AS n_ticks
FROM i GROUP BY kind, subject, island
