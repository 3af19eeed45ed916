SELECT location_id, timestamp_utc,
       last(temperature_c ORDER BY seq) FILTER (temperature_c IS NOT NULL) AS temperature_c,
       last(wind_speed_ms ORDER BY seq) FILTER (wind_speed_ms IS NOT NULL) AS wind_speed_ms,
       last(solar_rad_wm2 ORDER BY seq) FILTER (solar_rad_wm2 IS NOT NULL) AS solar_rad_wm2
FROM $usable GROUP BY 1, 2
