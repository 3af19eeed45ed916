WITH wanted AS (
    SELECT id AS location_id, latitude, longitude, DATE '2024-01-01' + unnest(range(367))::INT AS day FROM locations
),
lacking AS (
    SELECT *, day - (row_number() OVER (PARTITION BY location_id ORDER BY day))::INT AS run
    FROM wanted
    LEFT JOIN (SELECT location_id, t::DATE AS day, count(*) AS n FROM $hourly GROUP BY ALL) USING (location_id, day)
    WHERE n IS DISTINCT FROM 24
)
SELECT location_id, latitude, longitude, min(day) AS start_date, max(day) AS end_date,
       sum(24 - coalesce(n, 0))::BIGINT AS missing_hours
FROM lacking GROUP BY 1, 2, 3, run
