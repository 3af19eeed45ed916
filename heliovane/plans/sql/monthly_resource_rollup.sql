SELECT ['name_month', 'name', 'month', 'all'][grouping(name, obs_month) + 1] AS level, name, obs_month,
       count(*) AS n_hours, avg(solar_rad_wm2) AS avg_solar_wm2, avg(wind_speed_ms) AS avg_wind_ms,
       avg_solar_wm2 + 100 * avg_wind_ms AS combined_renewable_index
FROM (SELECT *, strftime(t, '%Y%m')::INT AS obs_month FROM $named_hourly WHERE $has_both)
GROUP BY CUBE (name, obs_month) HAVING count(*) > 0
