WITH holes AS (
    SELECT *, lag(h) OVER earlier AS h0, lag(value) OVER earlier AS value0 FROM $hourly_values
    WINDOW earlier AS (PARTITION BY location_id, measure ORDER BY h)
)
SELECT location_id, measure, strftime(make_timestamp(missing * 3600000000), '%Y-%m-%dT%H:00') AS timestamp_utc,
       (value0 * (h - missing) + value * (missing - h0)) / (h - h0) AS value, (h - h0 - 1)::INT AS gap_hours
FROM (SELECT *, unnest(range(h0 + 1, h)) AS missing FROM holes WHERE h - h0 <= 7)
