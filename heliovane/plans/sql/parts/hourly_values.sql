UNPIVOT (SELECT location_id, h, temperature_c AS temperature, wind_speed_ms AS wind, solar_rad_wm2 AS solar
         FROM $hourly)
ON temperature, wind, solar INTO NAME measure VALUE value
