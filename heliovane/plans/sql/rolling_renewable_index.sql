SELECT location_id, timestamp_utc, count(*) FILTER ($has_both) OVER last_day AS n_hours,
       avg(solar_rad_wm2) FILTER ($has_both) OVER last_day AS avg_solar_wm2,
       avg(wind_speed_ms) FILTER ($has_both) OVER last_day AS avg_wind_ms,
       avg_solar_wm2 + 100 * avg_wind_ms AS combined_renewable_index
FROM $hourly WINDOW last_day AS (PARTITION BY location_id ORDER BY h RANGE 23 PRECEDING)
