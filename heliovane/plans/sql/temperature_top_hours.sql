SELECT name, timestamp_utc, temperature_c FROM $named WHERE temperature_c IS NOT NULL
ORDER BY 3 DESC, name, timestamp_utc, location_id LIMIT 10
