-- Messages per log and reason that cannot take part or whose layout is off.
WITH pm AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM publish_msgs),
rm AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM relay_msgs),
p AS (SELECT string_split(value, chr(1)) AS f FROM pm),
r AS (SELECT string_split(value, chr(1)) AS f FROM rm),
pf AS (SELECT (f[1] IS NULL OR f[33] IS NULL) AS no_key,
              NOT (regexp_full_match(coalesce(f[28], ''), '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                   OR trim(coalesce(f[28], ''), ' ' || chr(9)) = 'NaN') AS no_rate,
              len(f) <> 36 AS field_count FROM p),
rf AS (SELECT (f[1] IS NULL OR f[13] IS NULL) AS no_key, f[23] IS NULL AS no_server, len(f) <> 27 AS field_count FROM r)
SELECT 'rtmp_publish' AS topic, 'no_key' AS reason, CAST(count(*) FILTER (WHERE no_key) AS BIGINT) AS n_messages FROM pf
UNION ALL SELECT 'rtmp_publish', 'no_rate', CAST(count(*) FILTER (WHERE no_rate) AS BIGINT) FROM pf
UNION ALL SELECT 'rtmp_publish', 'field_count', CAST(count(*) FILTER (WHERE field_count) AS BIGINT) FROM pf
UNION ALL SELECT 'request_relay', 'no_key', CAST(count(*) FILTER (WHERE no_key) AS BIGINT) FROM rf
UNION ALL SELECT 'request_relay', 'no_server', CAST(count(*) FILTER (WHERE no_server) AS BIGINT) FROM rf
UNION ALL SELECT 'request_relay', 'field_count', CAST(count(*) FILTER (WHERE field_count) AS BIGINT) FROM rf
