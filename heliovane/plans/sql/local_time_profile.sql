WITH iana AS (
    SELECT name FROM pg_timezone_names()
    WHERE NOT regexp_full_match(name, 'SystemV/.*|[A-Z]{2}T')
       OR name IN ('CET', 'EET', 'EST', 'HST', 'MET', 'MST', 'WET')
),
clocks AS (SELECT id, if(timezone IN (FROM iana), timezone, 'UTC') AS zone FROM locations)
SELECT location_id, hour(timezone(zone, timezone('UTC', t)))::INT AS local_hour, count(*) AS n_hours,
       avg(solar_rad_wm2) AS avg_solar_wm2, avg(wind_speed_ms) AS avg_wind_ms
FROM $hourly JOIN clocks ON clocks.id = location_id GROUP BY 1, 2
