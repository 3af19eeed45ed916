WITH winds AS (SELECT location_id, h, wind_speed_ms AS wind FROM $hourly WHERE wind BETWEEN 0 AND 75),
records AS (
    SELECT id, latitude, longitude, count(*) AS n, avg(wind) AS mean
    FROM winds JOIN locations ON id = location_id GROUP BY 1, 2, 3
),
chosen AS MATERIALIZED (
    SELECT a.id, b.id AS reference_id, b.mean
    FROM records a JOIN records b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE b.n > a.n AND $distance <= 50000 QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.n DESC, b.id) = 1
)
SELECT id AS location_id, reference_id, count(*) AS n_shared, regr_slope(a.wind, b.wind) AS slope,
       regr_intercept(a.wind, b.wind) + slope * mean AS long_term_wind_ms
FROM chosen JOIN winds a ON a.location_id = id JOIN winds b ON b.location_id = reference_id AND a.h = b.h
GROUP BY id, reference_id, mean HAVING count(*) >= 24 AND min(b.wind) != max(b.wind)
