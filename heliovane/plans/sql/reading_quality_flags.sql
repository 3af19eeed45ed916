SELECT id, location_id, timestamp_utc, 'temperature_range' AS flag, temperature_c AS value
FROM weather_hourly WHERE temperature_c NOT BETWEEN -90 AND 60
UNION ALL
SELECT id, location_id, timestamp_utc, 'wind_range', wind_speed_ms
FROM weather_hourly WHERE wind_speed_ms NOT BETWEEN 0 AND 75
UNION ALL
SELECT id, location_id, timestamp_utc, 'solar_range', solar_rad_wm2
FROM weather_hourly WHERE solar_rad_wm2 NOT BETWEEN 0 AND 1500
UNION ALL
SELECT id, location_id, timestamp_utc, 'wind_stuck', wind_speed_ms
FROM (SELECT *, h - row_number() OVER (PARTITION BY location_id, wind_speed_ms ORDER BY h) AS run
      FROM $hourly WHERE wind_speed_ms IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY location_id, wind_speed_ms, run) >= 6
