SELECT location_id, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time, count(*) AS n_hours,
       avg(wind_speed_ms) AS avg_wind_ms, avg(solar_rad_wm2) AS avg_solar_wm2
FROM (SELECT *, h - row_number() OVER (PARTITION BY location_id ORDER BY h) AS run
      FROM $hourly WHERE wind_speed_ms < 3 AND solar_rad_wm2 < 100)
GROUP BY location_id, run HAVING count(*) >= 12
