-- Messages per topic and arrival minute, from the topic's first minute to its last, gaps as zero.
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, epoch_ms(arrived_at) // 60000 AS tick FROM publish_msgs
  UNION ALL
  SELECT DISTINCT topic, kafka_partition, kafka_offset, epoch_ms(arrived_at) // 60000 AS tick FROM relay_msgs),
c AS (SELECT topic, tick, count(*) AS n FROM m GROUP BY topic, tick),
span AS (SELECT topic, min(tick) AS lo, max(tick) AS hi FROM c GROUP BY topic),
grid AS (SELECT topic, unnest(generate_series(lo, hi)) AS tick FROM span)
SELECT g.topic, g.tick, CAST(coalesce(c.n, 0) AS BIGINT) AS n_messages
FROM grid g LEFT JOIN c USING (topic, tick)
