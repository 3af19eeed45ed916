SELECT name, count(*) AS n_hours, avg(solar_rad_wm2) AS avg_solar_wm2, avg(wind_speed_ms) AS avg_wind_ms,
       avg_solar_wm2 + 100 * avg_wind_ms AS combined_renewable_index
FROM $named WHERE $has_both GROUP BY name
