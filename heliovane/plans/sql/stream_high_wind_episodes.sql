WITH strong AS (
    SELECT location_id, timestamp_utc, try_strptime(timestamp_utc, '%Y-%m-%dT%H:%M') AS t, max(wind_speed_ms) AS wind
    FROM $usable WHERE wind_speed_ms BETWEEN 15 AND 75 GROUP BY 1, 2
),
marked AS (SELECT *, t > lag(t) OVER (PARTITION BY location_id ORDER BY t) + INTERVAL 3 HOUR AS opens FROM strong)
SELECT location_id, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time, count(*) AS n_times,
       max(wind) AS peak_wind_ms
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_id ORDER BY t) AS episode FROM marked)
GROUP BY location_id, episode
