-- Shared fragment: stage rows, per-tick partials and both stages of the cascade over a tick grid.
{{joined_rows}},
rated AS (
  SELECT j.*,
         CASE WHEN regexp_full_match(p[28], '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                THEN TRY_CAST(trim(p[28], ' ' || chr(9)) AS FLOAT)
              WHEN trim(p[28], ' ' || chr(9)) = 'NaN' THEN CAST('NaN' AS FLOAT) END AS rate
  FROM joined j),
stage AS (
  SELECT tick, p[1] AS peer_id, p[24] || '-' || p[27] || '-' || p[19] AS isp_region, relay_ip,
         server_machine_room AS room, CASE WHEN rate > 0.5 AND NOT isnan(rate) THEN 1 ELSE 0 END AS bad
  FROM rated
  WHERE row_key IS NOT NULL AND relay_ip IS NOT NULL AND server_machine_room IS NOT NULL AND rate IS NOT NULL),
part AS (SELECT tick, peer_id, isp_region, relay_ip, room, count(*) AS n_all, sum(bad) AS n_bad FROM stage GROUP BY ALL),
span AS (SELECT min(tick) AS lo, max(tick) + {EXTRA} AS hi FROM part),
ticks AS (SELECT unnest(generate_series(lo, hi)) AS t FROM span),
s1 AS (SELECT tick, relay_ip, room, sum(n_all) AS n_all, sum(n_bad) AS n_bad FROM part GROUP BY ALL),
w1 AS (SELECT k.t AS u, s1.relay_ip, s1.room, sum(s1.n_all) AS y_all, sum(s1.n_bad) AS y_bad
       FROM ticks k JOIN s1 ON s1.tick BETWEEN k.t - {W1} AND k.t GROUP BY ALL),
d1 AS (SELECT u, room, count(*) AS d_all, count(*) FILTER (WHERE y_bad > 0) AS d_bad FROM w1 GROUP BY ALL),
n1 AS (SELECT k.t, w1.relay_ip, sum(y_all) AS n_all, sum(y_bad) AS n_bad, min(w1.room) AS grp
       FROM ticks k JOIN w1 ON w1.u BETWEEN k.t - {M1} AND k.t GROUP BY ALL),
st1 AS (SELECT n1.t AS tick, n1.relay_ip AS member, n1.grp, n1.n_all, n1.n_bad,
               coalesce(d1.d_all, 0) AS d_all, coalesce(d1.d_bad, 0) AS d_bad
        FROM n1 LEFT JOIN d1 ON d1.u = n1.t AND d1.room = n1.grp),
v1 AS (SELECT tick, CASE WHEN d_bad = d_all THEN 'room' ELSE 'ip' END AS kind, member, grp
       FROM st1 WHERE n_bad = n_all AND n_bad > 0),
w2 AS (SELECT k.t AS u, p.peer_id, p.isp_region, p.relay_ip, p.room, sum(p.n_all) AS y_all, sum(p.n_bad) AS y_bad
       FROM ticks k JOIN part p ON p.tick BETWEEN k.t - {W1} AND k.t GROUP BY ALL),
x2 AS (SELECT u, peer_id, isp_region, sum(y_all) AS y_all, sum(y_bad) AS y_bad FROM w2
       WHERE NOT EXISTS (SELECT 1 FROM v1 WHERE v1.kind = 'room' AND v1.tick = w2.u AND v1.grp = w2.room)
         AND NOT EXISTS (SELECT 1 FROM v1 WHERE v1.kind = 'ip' AND v1.tick = w2.u AND v1.member = w2.relay_ip)
       GROUP BY ALL),
d2 AS (SELECT u, isp_region, count(*) AS d_all, count(*) FILTER (WHERE y_bad > 0) AS d_bad FROM x2 GROUP BY ALL),
n2 AS (SELECT k.t, x2.peer_id, sum(y_all) AS n_all, sum(y_bad) AS n_bad, min(x2.isp_region) AS grp
       FROM ticks k JOIN x2 ON x2.u BETWEEN k.t - {M1} AND k.t GROUP BY ALL),
st2 AS (SELECT n2.t AS tick, n2.peer_id AS member, n2.grp, n2.n_all, n2.n_bad,
               coalesce(d2.d_all, 0) AS d_all, coalesce(d2.d_bad, 0) AS d_bad
        FROM n2 LEFT JOIN d2 ON d2.u = n2.t AND d2.isp_region = n2.grp),
v2 AS (SELECT tick, CASE WHEN d_bad = d_all THEN 'isp' ELSE 'cid' END AS kind, member, grp
       FROM st2 WHERE n_bad = n_all AND n_bad > 0),
verdicts AS (SELECT * FROM v1 UNION ALL SELECT * FROM v2)
