SELECT DISTINCT seq, load_id, location_id, timestamp_utc, reason FROM $rejects
