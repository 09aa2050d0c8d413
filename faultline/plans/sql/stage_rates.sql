-- Upload rates of the stage rows (NaN left out), with the UTC hour of their minute and their room.
WITH {{cascade}}
SELECT to_timestamp((tick // 60) * 3600) AS hour, server_machine_room, rate
FROM rated
WHERE row_key IS NOT NULL AND relay_ip IS NOT NULL AND server_machine_room IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
