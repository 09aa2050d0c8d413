-- Stage-2 stacked-window counts per device with its region label.
WITH {{cascade}}
SELECT t AS tick, peer_id, grp AS isp_region, CAST(n_all AS BIGINT) AS n_all, CAST(n_bad AS BIGINT) AS n_bad FROM n2
