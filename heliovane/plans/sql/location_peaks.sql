SELECT l.id AS location_id, name, max(temperature_c) AS max_temperature, max(wind_speed_ms) AS max_wind,
       max(solar_rad_wm2) AS max_solar
FROM locations l LEFT JOIN weather_hourly w ON l.id = w.location_id GROUP BY 1, 2
