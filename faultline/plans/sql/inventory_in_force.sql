-- Per minute and relay server: the inventory version in force and the rooms it lists.
WITH {{joined_rows}},
m AS (SELECT DISTINCT relv.tick, relv.q[23] AS relay_ip, relv.file_version FROM relv WHERE relv.q[23] IS NOT NULL),
r AS (SELECT file_version, relay_ip, list_sort(list(DISTINCT server_machine_room) FILTER (WHERE server_machine_room IS NOT NULL)) AS rooms
      FROM srv GROUP BY ALL)
SELECT m.tick, m.relay_ip, m.file_version, coalesce(r.rooms, []) AS rooms
FROM m LEFT JOIN r ON r.file_version = m.file_version AND r.relay_ip = m.relay_ip
