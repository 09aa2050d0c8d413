-- Hourly relay return values per server.
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrived_at, value FROM relay_msgs),
s AS (SELECT to_timestamp((epoch_ms(arrived_at) // 3600000) * 3600) AS hour, string_split(value, chr(1)) AS p FROM m)
SELECT hour, p[23] AS relay_ip, p[10] AS returnvalue, CAST(count(*) AS BIGINT) AS n_messages
FROM s GROUP BY ALL
