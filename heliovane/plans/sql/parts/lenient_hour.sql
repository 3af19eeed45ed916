coalesce(try_cast(regexp_extract(timestamp_utc[12:13], '^\s?([+-]?[0-9]+)', 1) AS INT), 0)
