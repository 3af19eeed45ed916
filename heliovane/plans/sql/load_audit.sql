WITH classes AS (
    SELECT load_id,
           CASE WHEN row_number() OVER (PARTITION BY seq) > 1 THEN 'repeated'
                WHEN location_id IS NULL OR NOT $is_real_time THEN 'rejected'
                WHEN id IS NOT NULL THEN 'stored'
                WHEN seq > min(seq) OVER (PARTITION BY location_id, timestamp_utc) THEN 'beaten'
                ELSE 'inserted' END AS fate
    FROM raw_readings LEFT JOIN weather_hourly USING (location_id, timestamp_utc)
)
SELECT load_id, count(*) AS n_delivered, count(*) FILTER (fate = 'repeated') AS n_repeated,
       count(*) FILTER (fate = 'rejected') AS n_rejected, count(*) FILTER (fate = 'stored') AS n_already_stored,
       count(*) FILTER (fate = 'beaten') AS n_offered_before, count(*) FILTER (fate = 'inserted') AS n_inserted
FROM classes GROUP BY load_id
