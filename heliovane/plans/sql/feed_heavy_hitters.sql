SELECT location_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM raw_readings WHERE location_id IS NOT NULL GROUP BY location_id QUALIFY approx_rows * 100 >= n_total
