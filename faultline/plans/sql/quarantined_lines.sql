-- Messages that cannot enter either stage, with the first reason that applies.
WITH pm AS (SELECT DISTINCT msg_id, topic, kafka_partition, kafka_offset, arrived_at, value FROM publish_msgs),
rm AS (SELECT DISTINCT msg_id, topic, kafka_partition, kafka_offset, arrived_at, value FROM relay_msgs),
p AS (SELECT *, string_split(value, chr(1)) AS f FROM pm),
r AS (SELECT *, string_split(value, chr(1)) AS f FROM rm),
q AS (
  SELECT msg_id, topic, arrived_at,
         CASE WHEN f[1] IS NULL OR f[33] IS NULL THEN 'no_key'
              WHEN NOT (regexp_full_match(coalesce(f[28], ''), '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                        OR trim(coalesce(f[28], ''), ' ' || chr(9)) = 'NaN') THEN 'no_rate' END AS reason, value
  FROM p
  UNION ALL
  SELECT msg_id, topic, arrived_at,
         CASE WHEN f[1] IS NULL OR f[13] IS NULL THEN 'no_key' WHEN f[23] IS NULL THEN 'no_server' END, value
  FROM r)
SELECT msg_id, topic, arrived_at, reason, value FROM q WHERE reason IS NOT NULL
