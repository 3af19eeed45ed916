WITH replayed AS (
    SELECT * FROM $answers JOIN $entries USING (site_seq)
    QUALIFY response_id = min(response_id) OVER (PARTITION BY site_seq, start_date, end_date) AND status = 'ok'
),
kept AS (
    SELECT name, latitude, longitude, timestamp_utc, solar_rad_wm2, wind_speed_ms
    FROM replayed JOIN $flattened USING (response_id, site_seq) WHERE $is_real_time
    QUALIFY row_number() OVER (PARTITION BY name, latitude, longitude, timestamp_utc
                               ORDER BY site_seq, start_date, end_date, pos) = 1
),
registered AS (
    SELECT row_number() OVER (ORDER BY min(site_seq)) AS location_id, name, latitude, longitude
    FROM replayed GROUP BY name, latitude, longitude
)
SELECT location_id, name, count(timestamp_utc) AS n_obs, avg(solar_rad_wm2) AS avg_solar_wm2,
       avg(wind_speed_ms) AS avg_wind_ms
FROM registered LEFT JOIN kept USING (name, latitude, longitude) GROUP BY 1, 2
