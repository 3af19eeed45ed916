SELECT name, avg(wind_speed_ms) AS avg_wind_ms FROM $named
GROUP BY name HAVING count(wind_speed_ms) > 0 ORDER BY 2 DESC, name
