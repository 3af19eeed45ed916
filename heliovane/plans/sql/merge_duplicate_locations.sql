WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM locations a JOIN locations b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE $distance <= 100
),
reached (location_id, member) AS (
    SELECT id, id FROM locations WHERE id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, member FROM reached JOIN links ON one = location_id
),
merged AS (
    SELECT location_id, min(member) AS canonical_id, count(*) OVER (PARTITION BY min(member)) AS group_size
    FROM reached GROUP BY location_id
),
judged AS (
    SELECT location_id, id = min(id) OVER (PARTITION BY canonical_id, timestamp_utc) AS kept
    FROM weather_hourly JOIN merged USING (location_id)
)
SELECT location_id, canonical_id, group_size, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_dropped
FROM merged LEFT JOIN judged USING (location_id) GROUP BY 1, 2, 3
