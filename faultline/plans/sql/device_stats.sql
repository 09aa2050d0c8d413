-- Stage-2 member statistics per device and minute.
WITH {{cascade}}
SELECT tick, member, grp, CAST(n_all AS BIGINT) AS n_all, CAST(n_bad AS BIGINT) AS n_bad,
       CAST(d_all AS BIGINT) AS d_all, CAST(d_bad AS BIGINT) AS d_bad FROM st2
