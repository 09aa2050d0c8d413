-- Publish messages paired with the relay messages of equal session key and minute.
WITH {{joined_rows}},
rk AS (SELECT relay_msg_id, tick, q[1] || '-' || q[13] AS row_key FROM rel)
SELECT pub.msg_id AS publish_msg_id, rk.relay_msg_id, pub.tick, pub.p[1] || '-' || pub.p[33] AS row_key
FROM pub LEFT JOIN rk ON rk.row_key = pub.p[1] || '-' || pub.p[33] AND rk.tick = pub.tick
