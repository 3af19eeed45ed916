WITH places AS (
    SELECT id, name, latitude, longitude, false AS is_new FROM locations
    UNION ALL
    SELECT coalesce(greatest((SELECT max(id) FROM locations), (SELECT max(location_id) FROM weather_hourly)), 0)
           + row_number() OVER (ORDER BY first_seq), name, latitude, longitude, true
    FROM $loaded_locations ANTI JOIN locations USING (name, latitude, longitude)
),
offered AS (
    SELECT * FROM $loaded_readings
    JOIN (SELECT name, latitude, longitude, min(id) AS location_id FROM places GROUP BY ALL)
    USING (name, latitude, longitude)
),
readings AS (
    SELECT location_id, wind_speed_ms, false AS added FROM weather_hourly
    UNION ALL
    SELECT location_id, wind_speed_ms, true FROM offered ANTI JOIN weather_hourly USING (location_id, timestamp_utc)
)
SELECT id AS location_id, name, is_new, count(*) FILTER (NOT added) AS n_before, count(*) FILTER (added) AS n_added,
       avg(wind_speed_ms) AS avg_wind_ms
FROM places LEFT JOIN readings ON id = readings.location_id GROUP BY 1, 2, 3
