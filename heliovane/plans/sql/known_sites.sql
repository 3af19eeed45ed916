SELECT site_seq, min(id) AS location_id FROM $entries JOIN locations USING (name, latitude, longitude) GROUP BY 1
