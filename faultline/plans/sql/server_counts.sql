-- Stage-1 stacked-window counts per server with its room label.
WITH {{cascade}}
SELECT t AS tick, relay_ip, grp AS room, CAST(n_all AS BIGINT) AS n_all, CAST(n_bad AS BIGINT) AS n_bad FROM n1
