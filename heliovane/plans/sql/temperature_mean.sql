SELECT name, avg(temperature_c) AS avg_temperature_c FROM $named
GROUP BY name HAVING count(temperature_c) > 0 ORDER BY 2 DESC, name
