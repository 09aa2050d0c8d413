-- Session keys carried by two or more distinct publish messages.
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrived_at, value FROM publish_msgs),
s AS (SELECT epoch_ms(arrived_at) // 60000 AS tick, value, string_split(value, chr(1)) AS p FROM m),
k AS (SELECT p[1] || '-' || p[33] AS row_key, tick, value FROM s)
SELECT row_key, CAST(count(*) AS BIGINT) AS n_messages, CAST(count(DISTINCT value) AS BIGINT) AS n_values,
       min(tick) AS first_tick, max(tick) AS last_tick
FROM k WHERE row_key IS NOT NULL GROUP BY row_key HAVING count(*) >= 2
