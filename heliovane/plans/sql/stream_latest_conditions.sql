SELECT location_id, timestamp_utc, seq, temperature_c, wind_speed_ms, solar_rad_wm2
FROM $usable WHERE coalesce(temperature_c, wind_speed_ms, solar_rad_wm2) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY timestamp_utc DESC, seq DESC) = 1
