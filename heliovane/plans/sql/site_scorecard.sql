WITH figures AS (
    SELECT name, measure, avg(value) AS mean, max(value) AS peak, (count(*) FILTER (place <= 10))::INT AS top_hours,
           (rank() OVER (PARTITION BY measure ORDER BY round(avg(value), 6) DESC))::INT AS rank
    FROM (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC, name) AS place FROM $named_values)
    GROUP BY name, measure
)
SELECT name, n_locations,
       s.mean AS avg_solar_wm2, s.peak AS max_solar_wm2, s.rank AS solar_rank,
       coalesce(s.top_hours, 0) AS top_solar_hours,
       w.mean AS avg_wind_ms, w.peak AS max_wind_ms, w.rank AS wind_rank,
       coalesce(w.top_hours, 0) AS top_wind_hours
FROM (SELECT name, count(*) AS n_locations FROM locations GROUP BY name)
LEFT JOIN (FROM figures WHERE measure = 'solar') s USING (name)
LEFT JOIN (FROM figures WHERE measure = 'wind') w USING (name)
