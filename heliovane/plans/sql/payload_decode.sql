SELECT response_id, status, timezone, lengths[1] AS n_time, lengths[2] AS n_temperature, lengths[3] AS n_wind,
       lengths[4] AS n_solar, list_min(lengths) AS n_rows
FROM $answers WHERE status = 'ok'
UNION ALL BY NAME
SELECT response_id, status FROM $answers WHERE status != 'ok'
