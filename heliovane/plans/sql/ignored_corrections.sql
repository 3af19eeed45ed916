WITH compared AS (
    SELECT location_id, unnest(['temperature', 'wind', 'solar']) AS measure,
           unnest([k.temperature_c, k.wind_speed_ms, k.solar_rad_wm2]) AS kept,
           unnest([o.temperature_c, o.wind_speed_ms, o.solar_rad_wm2]) AS latest
    FROM $latest_values o
    JOIN (FROM weather_hourly UNION ALL BY NAME FROM $additions) k USING (location_id, timestamp_utc)
)
SELECT location_id, measure, count(*) FILTER (kept IS NULL) AS n_filled, count(kept) AS n_changed,
       avg(abs(kept - latest)) AS mean_abs_change, max(abs(kept - latest)) AS max_abs_change
FROM compared WHERE latest IS NOT NULL AND (kept IS NULL OR kept != latest) GROUP BY 1, 2
