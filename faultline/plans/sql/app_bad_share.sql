-- Daily share of bad uploads per app and client type.
WITH {{cascade}},
d AS (SELECT DATE '1970-01-01' + CAST(epoch_ms(m.arrived_at) // 86400000 AS INTEGER) AS day,
             r.p[2] AS app_id, r.p[6] AS client_type, r.rate
      FROM (SELECT msg_id, p, rate FROM rated QUALIFY row_number() OVER (PARTITION BY msg_id) = 1) r
      JOIN (SELECT DISTINCT msg_id, arrived_at FROM pm) m USING (msg_id)
      WHERE r.rate IS NOT NULL)
SELECT day, app_id, client_type, CAST(count(*) AS BIGINT) AS n_all,
       CAST(count(*) FILTER (WHERE rate > 0.5 AND NOT isnan(rate)) AS BIGINT) AS n_bad,
       count(*) FILTER (WHERE rate > 0.5 AND NOT isnan(rate)) / count(*) AS bad_share
FROM d GROUP BY ALL
