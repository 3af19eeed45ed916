WITH with_offers AS (
    SELECT * FROM weather_hourly
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM weather_hourly) + row_number() OVER (ORDER BY seq),
           location_id, timestamp_utc, temperature_c, wind_speed_ms, solar_rad_wm2
    FROM $additions
),
places AS (
    SELECT min(id) AS location_id, name, latitude, longitude FROM locations GROUP BY ALL
    UNION ALL
    SELECT coalesce(greatest((SELECT max(id) FROM locations), (SELECT max(location_id) FROM with_offers)), 0)
           + row_number() OVER (ORDER BY first_seq), name, latitude, longitude
    FROM $loaded_locations ANTI JOIN locations USING (name, latitude, longitude)
),
answered AS (
    SELECT * FROM $flattened JOIN $entries USING (site_seq) JOIN places USING (name, latitude, longitude)
    WHERE $is_real_time
    QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_utc ORDER BY response_id, pos) = 1
)
SELECT * FROM with_offers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM with_offers) + row_number() OVER (ORDER BY response_id, pos),
       location_id, timestamp_utc, temperature_c, wind_speed_ms, solar_rad_wm2
FROM answered ANTI JOIN with_offers USING (location_id, timestamp_utc)
