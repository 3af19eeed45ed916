SELECT name, latitude, longitude, timestamp_utc, temperature_c, wind_speed_ms, solar_rad_wm2
FROM $flattened JOIN $entries USING (site_seq) WHERE $is_real_time
QUALIFY row_number() OVER (PARTITION BY name, latitude, longitude, timestamp_utc ORDER BY response_id, pos) = 1
