SELECT l.id AS location_id, min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time, count(h) AS n_hours,
       count(temperature_c + wind_speed_ms + solar_rad_wm2) AS n_complete, count(*) FILTER (gap > 0) AS n_gaps,
       coalesce(sum(gap), 0)::BIGINT AS missing_hours, coalesce(max(gap), 0) AS longest_gap_hours
FROM locations l
LEFT JOIN (SELECT *, h - lag(h) OVER (PARTITION BY location_id ORDER BY h) - 1 AS gap FROM $hourly) w
ON l.id = w.location_id GROUP BY 1
