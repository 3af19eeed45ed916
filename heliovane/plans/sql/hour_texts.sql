SELECT timestamp_utc[12:13] AS hour_text, count(*) AS n_rows FROM weather_hourly GROUP BY 1
