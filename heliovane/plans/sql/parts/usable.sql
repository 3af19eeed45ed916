SELECT * REPLACE (if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
                  if(isnan(wind_speed_ms), NULL, wind_speed_ms) AS wind_speed_ms,
                  if(isnan(solar_rad_wm2), NULL, solar_rad_wm2) AS solar_rad_wm2)
FROM raw_readings WHERE location_id IS NOT NULL AND $is_real_time
