SELECT coalesce(replace(left(time_text, 7), '-', '')::INT, 0) AS obs_month, count(*) AS n_rows,
       count(DISTINCT location_id) AS n_locations, count(temperature_c) AS n_temperature,
       count(wind_speed_ms) AS n_wind, count(solar_rad_wm2) AS n_solar,
       min(time_text) AS first_time, max(time_text) AS last_time
FROM (SELECT *, CASE WHEN $is_real_time THEN timestamp_utc END AS time_text FROM weather_hourly) GROUP BY 1
