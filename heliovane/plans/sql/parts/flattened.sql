SELECT response_id, pos::INT AS pos, site_seq, v[1] ->> '$$' AS timestamp_utc,
       nullif(v[2]::DOUBLE, 'NaN') AS temperature_c,
       nullif(v[3]::DOUBLE, 'NaN') AS wind_speed_ms, nullif(v[4]::DOUBLE, 'NaN') AS solar_rad_wm2
FROM (SELECT response_id, site_seq, unnest(range(list_min(lengths))) AS pos,
             unnest(list_zip(arrays[1], arrays[2], arrays[3], arrays[4], true)) AS v
      FROM $answers WHERE status = 'ok')
