SELECT * FROM (SELECT name, hour(t)::INT AS hour, avg(solar_rad_wm2) AS avg_solar_wm2
               FROM $named_hourly WHERE solar_rad_wm2 IS NOT NULL GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY round(avg_solar_wm2, 6) DESC, hour) = 1
