SELECT site_seq, (row_number() OVER (PARTITION BY site_seq ORDER BY distance_m, id))::INT AS position,
       id AS location_id, distance_m
FROM (SELECT site_seq, id, $distance AS distance_m
      FROM $placed_sites a JOIN locations b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1)
WHERE distance_m <= 50000 QUALIFY position <= 3
