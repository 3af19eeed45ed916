SELECT location_id, t::DATE AS day, count(*) AS n_hours, count(solar_rad_wm2) AS n_solar_hours,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       avg(wind_speed_ms) AS avg_wind_ms, max(wind_speed_ms) AS max_wind_ms, sum(solar_rad_wm2) / 1000 AS solar_kwh_m2
FROM $hourly GROUP BY 1, 2
