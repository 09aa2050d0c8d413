-- Devices and uploads through each blamed room while its alert lasted.
WITH {{cascade}},
s AS (SELECT DISTINCT tick, grp AS room FROM verdicts WHERE kind = 'room'),
i AS (SELECT room, tick, tick - row_number() OVER (PARTITION BY room ORDER BY tick) AS island FROM s),
e AS (SELECT room, min(tick) AS first_tick, max(tick) AS last_tick FROM i GROUP BY room, island)
SELECT e.room, e.first_tick, e.last_tick,
       CAST(count(DISTINCT p.peer_id) AS BIGINT) AS n_devices,
       CAST(coalesce(sum(p.n_all), 0) AS BIGINT) AS n_rows, CAST(coalesce(sum(p.n_bad), 0) AS BIGINT) AS n_bad
FROM e LEFT JOIN part p ON p.room = e.room AND p.tick BETWEEN e.first_tick AND e.last_tick
GROUP BY e.room, e.first_tick, e.last_tick
