WITH near AS (
    SELECT site_seq, combined_renewable_index AS index, 1 / pow(greatest($distance, 1000), 2) AS weight
    FROM $placed_sites a JOIN $location_index b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE $distance <= 50000
)
SELECT site_seq, count(weight) AS n_neighbours, sum(weight * index) / sum(weight) AS estimated_index
FROM $placed_sites LEFT JOIN near USING (site_seq) GROUP BY 1
