SELECT location_id, count(v) AS n_wind_hours,
       avg(CASE WHEN v >= 25 THEN 0 WHEN v >= 12 THEN 1 WHEN v >= 3 THEN (v * v * v - 27) / 1701 WHEN v < 3 THEN 0 END)
           AS wind_capacity_factor,
       count(s) AS n_solar_hours, avg(least(greatest(s / 1000, 0), 1)) FILTER (s IS NOT NULL) AS solar_capacity_factor
FROM (SELECT location_id, wind_speed_ms AS v, solar_rad_wm2 AS s FROM weather_hourly) GROUP BY 1
