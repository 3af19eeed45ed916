WITH means AS (SELECT *, round(avg_solar_wm2, 6) AS s, round(avg_wind_ms, 6) AS w FROM $name_index)
SELECT name, n_hours, avg_solar_wm2, avg_wind_ms FROM means a
WHERE NOT EXISTS (FROM means b WHERE b.s >= a.s AND b.w >= a.w AND (b.s > a.s OR b.w > a.w))
