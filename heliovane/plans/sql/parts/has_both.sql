solar_rad_wm2 IS NOT NULL AND wind_speed_ms IS NOT NULL
