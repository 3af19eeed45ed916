SELECT 'locations' AS table_name, count(*) AS n_rows FROM locations
UNION ALL
SELECT 'weather_hourly', count(*) FROM weather_hourly
