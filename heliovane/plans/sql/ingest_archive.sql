SELECT * EXCLUDE (first_seq)
FROM (SELECT row_number() OVER (ORDER BY first_seq) AS location_id, * FROM $loaded_locations)
JOIN $loaded_readings USING (name, latitude, longitude)
