SELECT 'observation_counts' AS report, name, NULL::INT AS hour, NULL::VARCHAR AS timestamp_utc,
       (SELECT count(*) FROM weather_hourly WHERE location_id = l.id)::DOUBLE AS value
FROM locations l
UNION ALL
SELECT measure || '_mean', name, NULL, NULL, avg(value) FROM $named_values GROUP BY 1, 2
UNION ALL
SELECT measure || '_top_hours', name, NULL, timestamp_utc, value FROM $named_values
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY value DESC, name, timestamp_utc) <= 10
UNION ALL
SELECT measure || '_diurnal_profile', name, $lenient_hour, NULL, avg(value) FROM $named_values GROUP BY 1, 2, 3
UNION ALL
SELECT 'renewable_index', name, NULL, NULL, combined_renewable_index FROM $name_index
