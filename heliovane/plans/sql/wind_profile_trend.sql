SELECT name, count(*)::INT AS n_profile_hours, max(wind) FILTER (hour = 3) AS wind_at_3,
       max(wind) FILTER (hour = 15) AS wind_at_15, regr_slope(wind, hour) AS slope,
       CASE WHEN round(slope, 6) > 0 THEN 'rising' WHEN round(slope, 6) < 0 THEN 'falling' ELSE 'flat' END AS trend
FROM (SELECT name, hour(t) AS hour, avg(wind_speed_ms) AS wind FROM $named_hourly GROUP BY 1, 2)
WHERE wind IS NOT NULL AND hour BETWEEN 3 AND 15 GROUP BY name HAVING count(*) >= 2
