SELECT name, timestamp_utc, wind_speed_ms FROM $named WHERE wind_speed_ms IS NOT NULL
ORDER BY 3 DESC, name, timestamp_utc, location_id LIMIT 10
