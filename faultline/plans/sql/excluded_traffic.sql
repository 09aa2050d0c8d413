-- Per minute, the window's traffic per room and server that the stage-1 verdicts set aside.
WITH {{cascade}},
br AS (SELECT DISTINCT tick, grp AS room FROM v1 WHERE kind = 'room'),
bs AS (SELECT DISTINCT tick, member AS relay_ip FROM v1 WHERE kind = 'ip'),
f AS (SELECT w1.*, EXISTS (SELECT 1 FROM br WHERE br.tick = w1.u AND br.room = w1.room) AS by_room,
             EXISTS (SELECT 1 FROM bs WHERE bs.tick = w1.u AND bs.relay_ip = w1.relay_ip) AS by_server
      FROM w1)
SELECT u AS tick, room AS server_machine_room, relay_ip, CAST(y_all AS BIGINT) AS n_all, CAST(y_bad AS BIGINT) AS n_bad,
       by_room, by_server
FROM f WHERE by_room OR by_server
