-- Keyed relay messages that no publish message of their minute answers.
WITH {{joined_rows}},
rk AS (SELECT relay_msg_id AS msg_id, tick, q[1] || '-' || q[13] AS row_key FROM rel),
pk AS (SELECT DISTINCT tick, p[1] || '-' || p[33] AS row_key FROM pub)
SELECT msg_id, tick, row_key,
       EXISTS (SELECT 1 FROM pk WHERE pk.row_key = rk.row_key) AS publish_elsewhere
FROM rk
WHERE row_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pk WHERE pk.row_key = rk.row_key AND pk.tick = rk.tick)
