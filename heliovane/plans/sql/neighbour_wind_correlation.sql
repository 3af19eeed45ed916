WITH pairs AS MATERIALIZED (
    SELECT a.id AS location_a, b.id AS location_b, $distance AS distance_m
    FROM locations a JOIN locations b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE a.id < b.id AND distance_m <= 25000
),
winds AS (SELECT location_id, h, wind_speed_ms AS wind FROM $hourly WHERE wind IS NOT NULL)
SELECT location_a, location_b, distance_m, count(*) AS n_hours,
       CASE WHEN min(a.wind) != max(a.wind) AND min(b.wind) != max(b.wind) THEN corr(a.wind, b.wind) END AS correlation
FROM pairs JOIN winds a ON a.location_id = location_a JOIN winds b ON b.location_id = location_b AND a.h = b.h
GROUP BY 1, 2, 3 HAVING count(*) >= 24
