SELECT location_id, timestamp_utc, solar_rad_wm2 + 100 * wind_speed_ms AS score FROM weather_hourly
