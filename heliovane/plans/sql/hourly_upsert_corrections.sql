SELECT location_id, timestamp_utc, if(w.id IS NULL, 'inserted', 'updated') AS action,
       coalesce(o.temperature_c, w.temperature_c) AS temperature_c,
       coalesce(o.wind_speed_ms, w.wind_speed_ms) AS wind_speed_ms,
       coalesce(o.solar_rad_wm2, w.solar_rad_wm2) AS solar_rad_wm2
FROM $latest_values o LEFT JOIN weather_hourly w USING (location_id, timestamp_utc)
EXCEPT
SELECT location_id, timestamp_utc, 'updated', temperature_c, wind_speed_ms, solar_rad_wm2 FROM weather_hourly
