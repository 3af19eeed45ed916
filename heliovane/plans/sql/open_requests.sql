SELECT site_seq, start_date, end_date, count(*) AS n_attempts, arg_max(status, response_id) AS reason
FROM $answers SEMI JOIN $entries USING (site_seq) GROUP BY 1, 2, 3 HAVING bool_and(status != 'ok')
UNION ALL
SELECT site_seq, DATE '2024-01-01', DATE '2025-01-01', 0, 'never_sent'
FROM $entries ANTI JOIN archive_responses USING (site_seq)
