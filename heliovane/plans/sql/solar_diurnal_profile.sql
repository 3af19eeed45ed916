SELECT name, $lenient_hour AS hour, avg(solar_rad_wm2) AS avg_solar_wm2 FROM $named
GROUP BY 1, 2 HAVING count(solar_rad_wm2) > 0 ORDER BY 1, 2
