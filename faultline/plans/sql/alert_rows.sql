-- Every minute's alert rows: time text of the tick's end followed by the subject.
WITH {{cascade}},
s AS (SELECT DISTINCT tick, kind, CASE WHEN kind IN ('room', 'isp') THEN grp ELSE member END AS subject FROM verdicts)
SELECT tick, kind AS alert_table,
       strftime(make_timestamp((tick + 1) * 60000000), '%Y-%m-%d %H:%M:%S') || subject AS row_key, subject
FROM s
