-- Per minute and ISP region: uploads, bad uploads and their share.
WITH {{cascade}}
SELECT tick, isp_region, CAST(sum(n_all) AS BIGINT) AS n_all, CAST(sum(n_bad) AS BIGINT) AS n_bad,
       sum(n_bad) / sum(n_all) AS bad_share FROM part GROUP BY ALL
