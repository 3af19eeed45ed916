SELECT name, location_id, timestamp_utc, 'solar' AS measure, solar_rad_wm2 AS value FROM $named WHERE value IS NOT NULL
UNION ALL
SELECT name, location_id, timestamp_utc, 'wind', wind_speed_ms AS value FROM $named WHERE value IS NOT NULL
