SELECT site_seq, start_date, end_date,
       CASE WHEN http_status < 400 THEN 'ok' WHEN http_status >= 400 THEN 'http_error' ELSE 'no_answer' END AS outcome,
       http_status, CASE WHEN http_status < 400 THEN coalesce(strlen(body), 0) END AS body_bytes
FROM archive_responses QUALIFY response_id = min(response_id) OVER (PARTITION BY site_seq, start_date, end_date)
