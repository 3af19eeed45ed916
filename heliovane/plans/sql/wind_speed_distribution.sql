SELECT *, n_hours / sum(n_hours) OVER (PARTITION BY name) AS share,
       sum(n_hours) OVER (PARTITION BY name ORDER BY speed_bin DESC) / sum(n_hours) OVER (PARTITION BY name)
           AS exceedance_share
FROM (SELECT name, least(floor(wind_speed_ms), 25)::INT AS speed_bin, count(*) AS n_hours
      FROM $named WHERE wind_speed_ms >= 0 GROUP BY 1, 2)
