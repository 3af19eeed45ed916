SELECT site_seq, lat AS latitude, lon AS longitude FROM sites
WHERE NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90 AND abs(lon) <= 180
