-- Inventory lines split into their five fields; lines with an empty server field skipped.
SELECT file_version, valid_from, line_no,
       p[1] AS relay_ip, p[2] AS server_machine_room, p[3] AS server_ip_prov,
       p[4] AS server_ip_city, p[5] AS server_ip_isp
FROM (SELECT *, string_split(line, chr(1)) AS p FROM server_lines)
WHERE p[1] <> ''
