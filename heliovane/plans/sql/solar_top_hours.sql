SELECT name, timestamp_utc, solar_rad_wm2 FROM $named WHERE solar_rad_wm2 IS NOT NULL
ORDER BY 3 DESC, name, timestamp_utc, location_id LIMIT 10
