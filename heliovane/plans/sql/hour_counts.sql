SELECT $lenient_hour AS hour, count(*) AS n_rows, count(*) FILTER (NOT $is_real_time) AS n_malformed
FROM weather_hourly GROUP BY 1
