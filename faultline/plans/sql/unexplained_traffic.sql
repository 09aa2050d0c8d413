-- Per minute, the window's traffic per device and region that stage 1 does not explain.
WITH {{cascade}}
SELECT u AS tick, peer_id, isp_region, CAST(y_all AS BIGINT) AS n_all, CAST(y_bad AS BIGINT) AS n_bad FROM x2
