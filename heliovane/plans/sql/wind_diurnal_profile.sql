SELECT name, $lenient_hour AS hour, avg(wind_speed_ms) AS avg_wind_ms FROM $named
GROUP BY 1, 2 HAVING count(wind_speed_ms) > 0 ORDER BY 1, 2
