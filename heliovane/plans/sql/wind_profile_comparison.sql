WITH winds AS (SELECT name, hour(t)::INT AS hour, wind_speed_ms AS wind FROM $named_hourly WHERE wind IS NOT NULL),
chosen AS (
    SELECT name, row_number() OVER (ORDER BY round(avg(wind), 6) DESC, name) AS place FROM winds GROUP BY name
)
SELECT hour,
       (SELECT name FROM chosen WHERE place = 1) AS name_1, avg(wind) FILTER (place = 1) AS wind_1,
       (SELECT name FROM chosen WHERE place = 2) AS name_2, avg(wind) FILTER (place = 2) AS wind_2,
       (SELECT name FROM chosen WHERE place = 3) AS name_3, avg(wind) FILTER (place = 3) AS wind_3
FROM winds JOIN chosen USING (name) WHERE place <= 3 GROUP BY hour
