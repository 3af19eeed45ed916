SELECT DISTINCT timestamp_utc, $lenient_hour AS hour FROM weather_hourly
