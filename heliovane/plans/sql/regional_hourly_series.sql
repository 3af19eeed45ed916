SELECT floor(latitude / 10)::INT * 10 AS region_lat, floor(longitude / 10)::INT * 10 AS region_lon, timestamp_utc,
       count(DISTINCT location_id) AS n_locations, avg(solar_rad_wm2) AS avg_solar_wm2,
       avg(wind_speed_ms) AS avg_wind_ms, avg(temperature_c) AS avg_temperature_c
FROM $hourly JOIN locations l ON l.id = location_id GROUP BY 1, 2, 3
