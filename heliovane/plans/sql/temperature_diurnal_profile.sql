SELECT name, $lenient_hour AS hour, avg(temperature_c) AS avg_temperature_c FROM $named
GROUP BY 1, 2 HAVING count(temperature_c) > 0 ORDER BY 1, 2
