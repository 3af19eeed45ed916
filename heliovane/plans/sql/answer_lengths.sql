SELECT response_id, list_min(lengths) AS n_rows, list_max(lengths) - n_rows AS n_cut FROM $answers WHERE status = 'ok'
