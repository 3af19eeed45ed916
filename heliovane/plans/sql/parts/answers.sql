WITH parsed AS (SELECT *, try_cast(body AS JSON) AS doc FROM archive_responses),
opened AS (
    SELECT *, [doc -> 'hourly' -> 'time', doc -> 'hourly' -> 'temperature_2m', doc -> 'hourly' -> 'wind_speed_10m',
               doc -> 'hourly' -> 'shortwave_radiation'] AS members,
           list_transform(members, lambda m: coalesce(try_cast(m AS JSON[]), [])) AS arrays
    FROM parsed
)
SELECT response_id, site_seq, start_date, end_date, arrays, coalesce(doc ->> 'timezone', 'UTC') AS timezone,
       list_transform(arrays, lambda a: len(a)::INT) AS lengths,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(doc) = 'OBJECT' AND coalesce(json_type(doc -> 'hourly'), 'NULL') IN ('OBJECT', 'NULL')
                 AND len(list_filter(members, lambda m: json_type(m) NOT IN ('ARRAY', 'NULL'))) = 0
                 AND len(list_filter(flatten(arrays[2:]),
                                     lambda e: json_type(e) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))) = 0
            THEN 'ok' ELSE 'bad_body' END AS status
FROM opened
