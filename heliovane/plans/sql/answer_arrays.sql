SELECT response_id, unnest(['time', 'temperature_2m', 'wind_speed_10m', 'shortwave_radiation']) AS member,
       unnest(lengths) AS n_elements
FROM $answers WHERE status = 'ok'
