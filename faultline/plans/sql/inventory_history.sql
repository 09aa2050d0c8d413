-- Validity intervals of each server's room assignment across the dated versions.
WITH v AS (SELECT file_version, min(valid_from) AS valid_from FROM server_lines GROUP BY file_version),
vs AS (SELECT file_version, valid_from, row_number() OVER (ORDER BY valid_from, file_version) AS seq,
              lead(valid_from) OVER (ORDER BY valid_from, file_version) AS next_from FROM v),
s AS (SELECT DISTINCT file_version, p[1] AS relay_ip, p[2] AS room
      FROM (SELECT file_version, string_split(line, chr(1)) AS p FROM server_lines)
      WHERE p[1] <> '' AND p[2] IS NOT NULL),
j AS (SELECT s.relay_ip, s.room, vs.seq, vs.valid_from, vs.next_from,
             vs.seq - row_number() OVER (PARTITION BY s.relay_ip, s.room ORDER BY vs.seq) AS island
      FROM s JOIN vs USING (file_version))
SELECT relay_ip, room AS server_machine_room, arg_min(valid_from, seq) AS valid_from, arg_max_null(next_from, seq) AS valid_to
FROM j GROUP BY relay_ip, room, island
