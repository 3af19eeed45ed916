WITH days AS (
    SELECT location_id, floor(latitude / 2) AS south, floor(longitude / 2) AS west, t::DATE AS day,
           avg(wind_speed_ms) AS wind
    FROM $hourly JOIN locations l ON l.id = location_id
    WHERE wind_speed_ms BETWEEN 0 AND 270 AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1, 2, 3, 4
),
compared AS (
    SELECT own.location_id, own.wind, avg(other.wind) AS around
    FROM days own JOIN days other USING (south, west, day) WHERE own.location_id != other.location_id GROUP BY 1, 2, day
)
SELECT location_id, count(*) AS n_days, median(wind / nullif(around, 0)) AS wind_ratio,
       coalesce(round(wind_ratio, 6) > 2.5, false) AS is_suspect
FROM compared GROUP BY 1
