SELECT location_id, count(temperature_c) AS n_temperature, count(wind_speed_ms) AS n_wind,
       count(solar_rad_wm2) AS n_solar
FROM weather_hourly GROUP BY 1
