-- Devices reported under two or more ISP regions.
WITH {{joined_rows}},
d AS (SELECT p[1] AS peer_id, p[24] || '-' || p[27] || '-' || p[19] AS isp_region, tick FROM pub),
g AS (SELECT peer_id, isp_region, min(tick) AS lo, max(tick) AS hi FROM d
      WHERE peer_id IS NOT NULL AND isp_region IS NOT NULL GROUP BY ALL)
SELECT peer_id, CAST(count(*) AS BIGINT) AS n_regions, list_sort(list(isp_region)) AS regions,
       min(lo) AS first_tick, max(hi) AS last_tick
FROM g GROUP BY peer_id HAVING count(*) >= 2
