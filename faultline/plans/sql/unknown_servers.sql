-- Relay servers with traffic but missing from the inventory version in force.
WITH {{joined_rows}},
m AS (SELECT relv.tick, relv.q[23] AS relay_ip, relv.file_version FROM relv WHERE relv.q[23] IS NOT NULL),
missing AS (SELECT * FROM m WHERE NOT EXISTS (
  SELECT 1 FROM srv WHERE srv.file_version = m.file_version AND srv.relay_ip = m.relay_ip))
SELECT relay_ip, CAST(count(*) AS BIGINT) AS n_messages, min(tick) AS first_tick, max(tick) AS last_tick,
       EXISTS (SELECT 1 FROM srv WHERE srv.relay_ip = missing.relay_ip) AS in_any_version
FROM missing GROUP BY relay_ip
