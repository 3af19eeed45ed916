WITH RECURSIVE good AS MATERIALIZED (SELECT * FROM $location_index WHERE round(combined_renewable_index, 6) >= 600),
links AS MATERIALIZED (
    SELECT a.location_id AS one, b.location_id AS other
    FROM good a JOIN good b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1 WHERE $distance <= 25000
),
reached (location_id, member) AS (
    SELECT location_id, location_id FROM good WHERE location_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, member FROM reached JOIN links ON one = location_id
)
SELECT location_id, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_size,
       avg(combined_renewable_index) OVER (PARTITION BY zone_id) AS zone_index
FROM good JOIN (SELECT location_id, min(member) AS zone_id FROM reached GROUP BY 1) USING (location_id)
