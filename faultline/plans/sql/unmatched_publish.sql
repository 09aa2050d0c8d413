-- Keyed publish messages with no relay message of equal key in their minute.
WITH {{joined_rows}},
pk AS (SELECT msg_id, tick, p[1] || '-' || p[33] AS row_key FROM pub),
rk AS (SELECT DISTINCT tick, q[1] || '-' || q[13] AS row_key FROM rel)
SELECT msg_id, tick, row_key,
       EXISTS (SELECT 1 FROM rk WHERE rk.row_key = pk.row_key) AS relay_elsewhere
FROM pk
WHERE row_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rk WHERE rk.row_key = pk.row_key AND rk.tick = pk.tick)
