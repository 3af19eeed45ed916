SELECT site_seq, lat AS latitude, lon AS longitude, 'temperature_2m,wind_speed_10m,shortwave_radiation' AS hourly,
       DATE '2024-01-01' AS start_date, DATE '2025-01-01' AS end_date, 'UTC' AS timezone
FROM sites WHERE NOT isnan(lat) AND NOT isnan(lon)
