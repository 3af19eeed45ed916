SELECT fetched_at::DATE AS day, count(*) AS n_calls, count(*) FILTER (http_status < 400) AS n_ok,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (http_status >= 400) - n_throttled AS n_http_error, n_calls - count(http_status) AS n_no_answer,
       1 - n_ok / n_calls AS failure_rate
FROM archive_responses GROUP BY 1
