SELECT a.location_id, a.measure, count(*) AS n_ramps, max(b.value - a.value) AS max_ramp,
       min(b.value - a.value) AS min_ramp, avg(abs(b.value - a.value)) AS mean_abs_ramp
FROM $hourly_values a JOIN $hourly_values b ON a.location_id = b.location_id AND a.measure = b.measure AND b.h = a.h + 1
WHERE a.measure != 'temperature' GROUP BY 1, 2
