WITH outputs AS (
    SELECT location_id, h, greatest(solar_rad_wm2 + 100 * wind_speed_ms, 0) AS output,
           avg(output) OVER (PARTITION BY location_id) AS mean_output
    FROM $hourly WHERE $has_both
),
levels AS (
    SELECT *, sum(1 - output / mean_output) OVER (PARTITION BY location_id ORDER BY h) AS level
    FROM outputs WHERE mean_output > 0
)
SELECT location_id, count(*) AS n_hours, max(mean_output) AS mean_output, max(rise) AS storage_hours
FROM (SELECT *, level - least(0, min(level) OVER (PARTITION BY location_id ORDER BY h)) AS rise FROM levels) GROUP BY 1
