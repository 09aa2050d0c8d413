-- Exact distinct servers and servers with bad rows per room and window.
WITH {{cascade}}
SELECT u AS tick, room, CAST(d_all AS BIGINT) AS d_all, CAST(d_bad AS BIGINT) AS d_bad FROM d1
