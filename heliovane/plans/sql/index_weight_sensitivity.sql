WITH ranked AS (
    SELECT name, wind_weight, avg_solar_wm2 + wind_weight * avg_wind_ms AS weighted_index,
           (rank() OVER (PARTITION BY wind_weight ORDER BY round(weighted_index, 6) DESC))::INT AS rank
    FROM (SELECT *, unnest([25, 50, 100, 200, 400]) AS wind_weight FROM $name_index)
)
SELECT r.*, standard.rank - r.rank AS rank_gain
FROM ranked r JOIN ranked standard ON standard.name = r.name AND standard.wind_weight = 100
