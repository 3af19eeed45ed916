SELECT name, measure,
       (row_number() OVER (PARTITION BY name, measure ORDER BY value DESC, timestamp_utc, location_id))::INT
           AS position,
       location_id, timestamp_utc, value
FROM $named_values QUALIFY position <= 10
