SELECT location_id, latitude, longitude, avg(solar_rad_wm2) AS avg_solar_wm2, avg(wind_speed_ms) AS avg_wind_ms,
       avg_solar_wm2 + 100 * avg_wind_ms AS combined_renewable_index
FROM weather_hourly JOIN locations l ON l.id = location_id WHERE $has_both GROUP BY 1, 2, 3
