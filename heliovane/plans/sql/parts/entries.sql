SELECT site_seq, name, lat AS latitude, lon AS longitude FROM sites
WHERE name IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
