-- Servers listed more than once in one inventory version.
WITH s AS (SELECT file_version, string_split(line, chr(1)) AS p FROM server_lines),
d AS (SELECT file_version, p[1] AS relay_ip, p[2] AS room FROM s WHERE p[1] <> '')
SELECT file_version, relay_ip, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT room) AS BIGINT) AS n_rooms,
       coalesce(list_sort(list(DISTINCT room) FILTER (WHERE room IS NOT NULL)), []) AS rooms
FROM d GROUP BY file_version, relay_ip HAVING count(*) >= 2
