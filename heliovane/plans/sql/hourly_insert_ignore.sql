SELECT * EXCLUDE (id) FROM weather_hourly
UNION ALL
SELECT * EXCLUDE (seq, load_id, received_at) FROM $additions
