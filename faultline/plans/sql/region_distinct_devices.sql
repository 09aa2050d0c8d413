-- Exact distinct devices and devices with bad rows per ISP region and window, after exclusions.
WITH {{cascade}}
SELECT u AS tick, isp_region, CAST(d_all AS BIGINT) AS d_all, CAST(d_bad AS BIGINT) AS d_bad FROM d2
