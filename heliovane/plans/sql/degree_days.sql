SELECT location_id, strftime(day, '%Y%m')::INT AS obs_month, count(*) AS n_days,
       sum(greatest(18 - mean, 0)) AS heating_degree_days, sum(greatest(mean - 18, 0)) AS cooling_degree_days
FROM (SELECT location_id, t::DATE AS day, avg(temperature_c) AS mean
      FROM $hourly WHERE temperature_c BETWEEN -90 AND 60 GROUP BY 1, 2)
GROUP BY 1, 2
