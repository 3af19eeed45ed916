WITH means AS (
    SELECT location_id, radians(15 * (hour(t) - 12) + longitude) AS past_noon, avg(solar_rad_wm2) AS mean
    FROM $hourly JOIN locations l ON l.id = location_id
    WHERE solar_rad_wm2 BETWEEN 0 AND 1500 AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY 1, 2
),
dial AS (
    SELECT location_id, sum(mean * cos(past_noon)) AS x, sum(mean * sin(past_noon)) AS y, sum(mean) AS total
    FROM means GROUP BY 1 HAVING count(*) = 24
)
SELECT location_id, degrees(atan2(y, x)) / 15 AS offset_hours, abs(round(offset_hours, 6)) > 2 AS is_suspect
FROM dial WHERE sqrt(x * x + y * y) > total / 10
