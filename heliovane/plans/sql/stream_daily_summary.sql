SELECT location_id, t::DATE AS day, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       avg(solar_rad_wm2) FILTER (NOT late) AS avg_solar_wm2, avg(wind_speed_ms) FILTER (NOT late) AS avg_wind_ms,
       max(wind_speed_ms) FILTER (NOT late) AS max_wind_ms
FROM (SELECT *, try_strptime(timestamp_utc, '%Y-%m-%dT%H:%M') AS t, received_at > t + INTERVAL 168 HOUR AS late
      FROM $first_offers)
GROUP BY 1, 2
