SELECT location_id, timestamp_utc, solar_rad_wm2 FROM weather_hourly WHERE solar_rad_wm2 IS NOT NULL
