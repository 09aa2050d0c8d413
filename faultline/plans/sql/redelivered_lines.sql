-- Lines delivered more than once under different offsets.
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrived_at, value FROM publish_msgs
  UNION ALL
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrived_at, value FROM relay_msgs)
SELECT topic, value, CAST(count(*) AS BIGINT) AS n_messages, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM m GROUP BY topic, value HAVING count(*) >= 2
