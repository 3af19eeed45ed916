SELECT * FROM $usable QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_utc ORDER BY seq) = 1
