SELECT l.name, w.* FROM $hourly w JOIN locations l ON l.id = w.location_id
