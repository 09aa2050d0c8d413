-- Per log and arrival hour: how far arrival lags the record timestamp.
WITH m AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrived_at, string_split(value, chr(1))[33] AS ts FROM publish_msgs
  UNION ALL
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrived_at, string_split(value, chr(1))[13] AS ts FROM relay_msgs),
d AS (SELECT topic, to_timestamp((epoch_ms(arrived_at) // 3600000) * 3600) AS hour,
             epoch_ms(arrived_at) - TRY_CAST(ts AS BIGINT) AS delay_ms
      FROM m WHERE regexp_full_match(ts, '-?[0-9]+'))
SELECT topic, hour, CAST(count(*) AS BIGINT) AS n_messages,
       CAST(count(*) FILTER (WHERE delay_ms > 60000) AS BIGINT) AS n_late_minute,
       CAST(count(*) FILTER (WHERE delay_ms > 3600000) AS BIGINT) AS n_late_hour,
       CAST(count(*) FILTER (WHERE delay_ms < 0) AS BIGINT) AS n_ahead,
       max(delay_ms) AS max_delay_ms
FROM d GROUP BY topic, hour
