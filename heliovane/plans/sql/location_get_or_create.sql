WITH created AS (
    SELECT name, latitude, longitude, min(site_seq) AS first_seq, 'UTC' AS timezone,
           (SELECT coalesce(max(id), 0) FROM locations) + row_number() OVER (ORDER BY min(site_seq)) AS id
    FROM $entries ANTI JOIN locations USING (name, latitude, longitude) GROUP BY 1, 2, 3
),
matched AS (
    SELECT * FROM $entries JOIN (FROM locations UNION ALL BY NAME FROM created) USING (name, latitude, longitude)
    QUALIFY id = min(id) OVER (PARTITION BY site_seq)
)
SELECT site_seq,
       CASE WHEN id IS NULL THEN 'refused' WHEN site_seq = first_seq THEN 'created' ELSE 'found' END AS status,
       id AS location_id, timezone
FROM sites LEFT JOIN matched USING (site_seq)
