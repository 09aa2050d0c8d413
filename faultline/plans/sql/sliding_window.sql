-- Per server, rows and bad rows of the hour ending at each minute (to the last data minute plus 59).
WITH {{cascade}}
SELECT u AS tick, relay_ip, CAST(sum(y_all) AS BIGINT) AS n_all, CAST(sum(y_bad) AS BIGINT) AS n_bad FROM w1 GROUP BY ALL
