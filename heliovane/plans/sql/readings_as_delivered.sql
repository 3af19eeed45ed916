SELECT location_id, timestamp_utc AS time, temperature_c AS temperature_2m, wind_speed_ms AS wind_speed_10m,
       solar_rad_wm2 AS shortwave_radiation
FROM weather_hourly
