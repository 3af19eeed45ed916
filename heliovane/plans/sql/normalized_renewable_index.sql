WITH shifted AS (
    SELECT name, avg_solar_wm2 - min(avg_solar_wm2) OVER () AS solar, avg_wind_ms - min(avg_wind_ms) OVER () AS wind
    FROM $name_index
)
SELECT name, if(max(solar) OVER () < 1e-9, 0, solar / max(solar) OVER ()) AS solar_score,
       if(max(wind) OVER () < 1e-9, 0, wind / max(wind) OVER ()) AS wind_score,
       (solar_score + wind_score) / 2 AS normalized_index
FROM shifted
