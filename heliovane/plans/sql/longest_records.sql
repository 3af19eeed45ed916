SELECT name, (SELECT count(*) FROM weather_hourly WHERE location_id = l.id) AS n_obs FROM locations l
ORDER BY n_obs DESC, name
