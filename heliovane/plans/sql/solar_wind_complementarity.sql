SELECT location_id, count(*) AS n_hours,
       CASE WHEN count(DISTINCT solar_rad_wm2) > 1 AND count(DISTINCT wind_speed_ms) > 1
            THEN corr(solar_rad_wm2, wind_speed_ms) END AS correlation,
       avg(wind_speed_ms) FILTER (solar_rad_wm2 <= 0) AS dark_wind_ms,
       avg(wind_speed_ms) FILTER (solar_rad_wm2 > 0) AS light_wind_ms
FROM weather_hourly WHERE $has_both GROUP BY 1
