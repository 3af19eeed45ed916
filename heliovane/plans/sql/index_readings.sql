SELECT location_id, timestamp_utc, solar_rad_wm2, wind_speed_ms FROM weather_hourly WHERE $has_both
