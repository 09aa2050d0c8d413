-- Per tick, device, region, server and room: usable rows and bad rows.
WITH {{cascade}}
SELECT tick, peer_id, isp_region, relay_ip, room AS server_machine_room,
       CAST(n_all AS BIGINT) AS n_all, CAST(n_bad AS BIGINT) AS n_bad FROM part
