SELECT l.name, w.* FROM weather_hourly w JOIN locations l ON l.id = w.location_id
