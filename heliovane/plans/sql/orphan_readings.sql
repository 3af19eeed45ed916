SELECT * FROM weather_hourly WHERE location_id NOT IN (SELECT id FROM locations)
