SELECT name, latitude, longitude, timezone, count(timestamp_utc) AS n_obs, avg(solar_rad_wm2) AS avg_solar_wm2,
       avg(wind_speed_ms) AS avg_wind_ms
FROM $loaded_locations LEFT JOIN $loaded_readings USING (name, latitude, longitude) GROUP BY ALL
