SELECT name, count(w.id) AS n_before, count(*) AS n_after,
       avg(solar_rad_wm2 + 100 * wind_speed_ms) FILTER (w.id IS NOT NULL) AS index_before,
       avg(solar_rad_wm2 + 100 * wind_speed_ms) AS index_after
FROM (FROM weather_hourly UNION ALL BY NAME FROM $additions) w JOIN locations l ON l.id = location_id
WHERE $has_both GROUP BY name
