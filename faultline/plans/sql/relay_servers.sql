-- Each relay message enriched from the inventory version in force.
WITH {{joined_rows}}
SELECT relv.relay_msg_id AS msg_id, relv.tick, relv.q[1] || '-' || relv.q[13] AS row_key, relv.q[23] AS relay_ip,
       relv.q[24] AS relay_port, relv.q[10] AS returnvalue, relv.file_version, s.server_machine_room,
       s.server_ip_prov, s.server_ip_city, s.server_ip_isp
FROM relv LEFT JOIN srv s ON s.file_version = relv.file_version AND s.relay_ip = relv.q[23]
