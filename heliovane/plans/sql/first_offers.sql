SELECT location_id, timestamp_utc, seq, temperature_c, wind_speed_ms, solar_rad_wm2 FROM $first_offers
