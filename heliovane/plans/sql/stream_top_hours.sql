SELECT measure,
       (row_number() OVER (PARTITION BY measure ORDER BY value DESC, name, timestamp_utc, location_id))::INT
           AS position,
       name, location_id, timestamp_utc, value
FROM (SELECT *, unnest(['solar', 'wind']) AS measure, unnest([solar_rad_wm2, wind_speed_ms]) AS value
      FROM $first_offers JOIN locations ON id = location_id)
WHERE value IS NOT NULL QUALIFY position <= 10
