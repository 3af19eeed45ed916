SELECT name, latitude, longitude, min(site_seq) AS first_seq, arg_min(timezone, response_id) AS timezone
FROM $answers JOIN $entries USING (site_seq) WHERE status = 'ok' GROUP BY 1, 2, 3
