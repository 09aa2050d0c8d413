-- Per minute: publish and relay volumes and publish lines that found a relay line.
WITH {{joined_rows}},
np AS (SELECT tick, count(*) AS n FROM pub GROUP BY tick),
nr AS (SELECT tick, count(*) AS n FROM rel GROUP BY tick),
nm AS (SELECT tick, count(*) AS n FROM pub p
       WHERE p.p[1] || '-' || p.p[33] IS NOT NULL AND EXISTS (
         SELECT 1 FROM rel r WHERE r.tick = p.tick AND r.q[1] || '-' || r.q[13] = p.p[1] || '-' || p.p[33])
       GROUP BY tick),
span AS (SELECT min(tick) AS lo, max(tick) AS hi FROM (SELECT tick FROM pub UNION ALL SELECT tick FROM rel)),
grid AS (SELECT unnest(generate_series(lo, hi)) AS tick FROM span)
SELECT g.tick, CAST(coalesce(np.n, 0) AS BIGINT) AS n_publish, CAST(coalesce(nr.n, 0) AS BIGINT) AS n_relay,
       CAST(coalesce(nm.n, 0) AS BIGINT) AS n_matched
FROM grid g LEFT JOIN np USING (tick) LEFT JOIN nr USING (tick) LEFT JOIN nm USING (tick)
