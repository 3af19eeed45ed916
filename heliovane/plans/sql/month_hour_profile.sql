SELECT name, month(t)::INT AS month, hour(t)::INT AS hour, count(solar_rad_wm2) AS n_solar,
       avg(solar_rad_wm2) AS avg_solar_wm2, count(wind_speed_ms) AS n_wind, avg(wind_speed_ms) AS avg_wind_ms
FROM $named_hourly GROUP BY 1, 2, 3 HAVING n_solar + n_wind > 0
