-- Relay messages with the session key, server, port and return value.
WITH m AS (SELECT DISTINCT msg_id, topic, kafka_partition, kafka_offset, arrived_at, value FROM relay_msgs),
s AS (SELECT msg_id, epoch_ms(arrived_at) // 60000 AS tick, string_split(value, chr(1)) AS p FROM m)
SELECT msg_id, tick, p[1] || '-' || p[13] AS row_key, p[1] AS peer_id, p[10] AS returnvalue,
       p[13] AS "timestamp", p[23] AS relay_ip, p[24] AS relay_port
FROM s
