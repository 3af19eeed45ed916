coalesce(regexp_full_match(timestamp_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]')
         AND try_cast(left(timestamp_utc, 10) AS DATE) IS NOT NULL, false)
