-- Each day's twenty devices with the most bad uploads.
WITH {{cascade}},
d AS (SELECT DATE '1970-01-01' + CAST(epoch_ms(m.arrived_at) // 86400000 AS INTEGER) AS day, r.p[1] AS peer_id, r.rate
      FROM (SELECT msg_id, p, rate FROM rated QUALIFY row_number() OVER (PARTITION BY msg_id) = 1) r
      JOIN (SELECT DISTINCT msg_id, arrived_at FROM pm) m USING (msg_id)
      WHERE r.p[1] IS NOT NULL),
c AS (SELECT day, peer_id, CAST(count(*) FILTER (WHERE rate > 0.5 AND NOT isnan(rate)) AS BIGINT) AS n_bad,
             CAST(count(*) FILTER (WHERE rate IS NOT NULL) AS BIGINT) AS n_all
      FROM d GROUP BY ALL HAVING n_bad > 0),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_bad DESC, peer_id) AS INTEGER) AS rank FROM c)
SELECT day, rank, peer_id, n_bad, n_all FROM k WHERE rank <= 20
