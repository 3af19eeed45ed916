SELECT response_id, timezone FROM $answers WHERE status = 'ok'
