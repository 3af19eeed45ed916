SELECT name, avg(solar_rad_wm2) AS avg_solar_wm2 FROM $named
GROUP BY name HAVING count(solar_rad_wm2) > 0 ORDER BY 2 DESC, name
