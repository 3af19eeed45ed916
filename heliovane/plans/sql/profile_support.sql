SELECT name, $lenient_hour AS hour, count(solar_rad_wm2) AS n_solar, count(wind_speed_ms) AS n_wind
FROM $named GROUP BY 1, 2 HAVING n_solar + n_wind > 0 ORDER BY 1, 2
