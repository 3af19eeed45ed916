SELECT (SELECT coalesce(max(id), 0) FROM weather_hourly) + row_number() OVER (ORDER BY seq) AS id,
       location_id, timestamp_utc, seq
FROM $additions
