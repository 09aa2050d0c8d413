-- Publish messages that became two or more joined rows.
WITH {{joined_rows}}
SELECT msg_id, tick, row_key, CAST(count(DISTINCT relay_msg_id) AS BIGINT) AS n_relay, CAST(count(*) AS BIGINT) AS n_rows
FROM joined GROUP BY msg_id, tick, row_key HAVING count(*) >= 2
