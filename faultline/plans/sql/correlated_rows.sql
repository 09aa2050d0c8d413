-- The 42-field joined rows.
WITH {{joined_rows}}
SELECT msg_id, tick, row_key,
       p[1] AS "peer_id",
       p[2] AS "app_id",
       p[3] AS "beat",
       p[4] AS "bitrate",
       p[5] AS "broker",
       p[6] AS "client_type",
       p[7] AS "create_at",
       p[8] AS "framerate",
       p[9] AS "geoip",
       p[10] AS "host",
       p[11] AS "input_type",
       p[12] AS "ip",
       p[13] AS "log_len",
       p[14] AS "log_type",
       p[15] AS "msg_cmd",
       p[16] AS "port",
       p[17] AS "public_ip_area",
       p[18] AS "public_ip_cc",
       p[19] AS "public_ip_city",
       p[20] AS "public_ip_code",
       p[21] AS "public_ip_continent",
       p[22] AS "public_ip_country",
       p[23] AS "public_ip_en",
       p[24] AS "public_ip_isp",
       p[25] AS "public_ip_latitude",
       p[26] AS "public_ip_longitude",
       p[27] AS "public_ip_prov",
       p[28] AS "send_rate",
       p[29] AS "send_time",
       p[30] AS "session",
       p[31] AS "tags",
       p[32] AS "time_toal",
       p[33] AS "timestamp",
       p[34] AS "viewers",
       p[35] AS "wait_time",
       relay_ip, relay_port, returnvalue, server_machine_room, server_ip_prov, server_ip_city, server_ip_isp
FROM joined
