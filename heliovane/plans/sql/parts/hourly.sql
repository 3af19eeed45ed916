SELECT *, (epoch(t) / 3600)::BIGINT AS h
FROM (SELECT *, try_strptime(timestamp_utc, '%Y-%m-%dT%H:%M') AS t FROM weather_hourly)
WHERE $is_real_time AND minute(t) = 0
