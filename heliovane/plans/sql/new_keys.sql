SELECT location_id, timestamp_utc, seq FROM $additions
