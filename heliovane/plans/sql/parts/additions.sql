SELECT * FROM $first_offers ANTI JOIN weather_hourly USING (location_id, timestamp_utc)
