WITH script AS (
    SELECT site_seq, response_id, status, row_number() OVER (PARTITION BY site_seq ORDER BY response_id) AS n_calls
    FROM $answers
),
called AS (
    SELECT *, if(site_seq IN (SELECT site_seq FROM script WHERE n_calls = 1 AND status = 'ok'), 1, 2)::BIGINT AS n_calls
    FROM $entries
),
last_calls AS (SELECT * FROM called LEFT JOIN script USING (site_seq, n_calls)),
kept AS (
    SELECT * FROM last_calls JOIN $flattened USING (response_id, site_seq) WHERE $is_real_time
    QUALIFY row_number() OVER (PARTITION BY name, latitude, longitude, timestamp_utc
                               ORDER BY n_calls, site_seq, pos) = 1
),
registered AS (
    SELECT row_number() OVER (ORDER BY min((n_calls, site_seq))) AS location_id, name, latitude, longitude, status
    FROM last_calls WHERE status = 'ok' GROUP BY name, latitude, longitude, status
),
figures AS (
    SELECT location_id, count(timestamp_utc) AS n_obs, avg(solar_rad_wm2) AS avg_solar_wm2,
           avg(wind_speed_ms) AS avg_wind_ms
    FROM registered LEFT JOIN kept USING (name, latitude, longitude) GROUP BY 1
)
SELECT site_seq, n_calls, coalesce(status, 'no_answer') AS outcome, location_id, n_obs, avg_solar_wm2, avg_wind_ms
FROM last_calls LEFT JOIN registered USING (name, latitude, longitude, status) LEFT JOIN figures USING (location_id)
