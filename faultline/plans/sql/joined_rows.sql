-- Shared fragment: distinct messages, the inventory version in force, and publish ⟕ relay ⟕ inventory.
pm AS (SELECT DISTINCT msg_id, topic, kafka_partition, kafka_offset, arrived_at, value FROM publish_msgs),
pub AS (SELECT msg_id, {PUB_TICK} AS tick, string_split(value, chr(1)) AS p FROM pm),
rm AS (SELECT DISTINCT msg_id, topic, kafka_partition, kafka_offset, arrived_at, value FROM relay_msgs),
rel AS (SELECT msg_id AS relay_msg_id, {REL_TICK} AS tick, string_split(value, chr(1)) AS q FROM rm),
ver AS (SELECT file_version, min(valid_from) AS vf,
               CAST(ceil(epoch_ms(min(valid_from)) / 60000.0) AS BIGINT) AS from_tick
        FROM server_lines GROUP BY file_version),
ver2 AS (SELECT file_version, from_tick, lead(from_tick) OVER (ORDER BY vf, file_version) AS to_tick FROM ver),
srv AS (SELECT file_version, p[1] AS relay_ip, p[2] AS server_machine_room, p[3] AS server_ip_prov,
               p[4] AS server_ip_city, p[5] AS server_ip_isp
        FROM (SELECT file_version, string_split(line, chr(1)) AS p FROM server_lines) WHERE p[1] <> ''),
relv AS (SELECT r.*, v.file_version FROM rel r
         LEFT JOIN ver2 v ON r.tick >= v.from_tick AND (v.to_tick IS NULL OR r.tick < v.to_tick)),
rels AS (SELECT relv.relay_msg_id, relv.tick, q[1] || '-' || q[13] AS row_key, q[23] AS relay_ip,
                q[24] AS relay_port, q[10] AS returnvalue, s.server_machine_room, s.server_ip_prov,
                s.server_ip_city, s.server_ip_isp
         FROM relv LEFT JOIN srv s ON s.file_version = relv.file_version AND s.relay_ip = relv.q[23]
         WHERE relv.tick IS NOT NULL),
joined AS (
  SELECT pub.msg_id, pub.tick, pub.p[1] || '-' || pub.p[33] AS row_key, pub.p,
         rels.relay_msg_id, rels.relay_ip, rels.relay_port, rels.returnvalue, rels.server_machine_room,
         rels.server_ip_prov, rels.server_ip_city, rels.server_ip_isp
  FROM pub LEFT JOIN rels ON rels.row_key = pub.p[1] || '-' || pub.p[33] AND rels.tick = pub.tick
  WHERE pub.tick IS NOT NULL)
