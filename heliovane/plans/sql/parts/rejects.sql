SELECT *, CASE WHEN location_id IS NULL THEN 'no_location' WHEN timestamp_utc IS NULL THEN 'no_time'
               WHEN NOT $is_real_time THEN 'bad_time' END AS reason
FROM raw_readings WHERE reason IS NOT NULL
