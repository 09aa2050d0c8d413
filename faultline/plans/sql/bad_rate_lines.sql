-- Publish lines whose rate, as a 32-bit float, is strictly above 0.5 (NaN not).
WITH m AS (SELECT DISTINCT msg_id, topic, kafka_partition, kafka_offset, arrived_at, value FROM publish_msgs),
s AS (SELECT msg_id, epoch_ms(arrived_at) // 60000 AS tick, string_split(value, chr(1)) AS p FROM m),
r AS (
  SELECT msg_id, tick, p[1] || '-' || p[33] AS row_key, p[28] AS send_rate,
         CASE WHEN regexp_full_match(p[28], '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                THEN TRY_CAST(trim(p[28], ' ' || chr(9)) AS FLOAT)
              WHEN trim(p[28], ' ' || chr(9)) = 'NaN' THEN CAST('NaN' AS FLOAT) END AS rate
  FROM s)
SELECT msg_id, tick, row_key, send_rate, rate FROM r WHERE rate > 0.5 AND NOT isnan(rate)
