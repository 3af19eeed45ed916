SELECT name, latitude, longitude, count(timestamp_utc) AS n_obs, min(timestamp_utc) AS first_time,
       max(timestamp_utc) AS last_time, avg(solar_rad_wm2) AS avg_solar_wm2
FROM $loaded_locations LEFT JOIN $loaded_readings USING (name, latitude, longitude) GROUP BY ALL
