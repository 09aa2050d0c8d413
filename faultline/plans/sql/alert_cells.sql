-- Every minute's alert rows as wide-column cells.
WITH {{cascade}},
s AS (SELECT DISTINCT tick, kind, CASE WHEN kind IN ('room', 'isp') THEN grp ELSE member END AS subject FROM verdicts)
SELECT tick, kind AS alert_table, strftime(make_timestamp((tick + 1) * 60000000), '%Y-%m-%d %H:%M:%S') || subject AS row_key,
       'cf' AS family, CASE WHEN kind = 'ip' THEN 'ip_server' ELSE kind END AS qualifier, subject AS value
FROM s
