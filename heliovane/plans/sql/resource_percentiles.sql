SELECT name, measure, count(*) AS n_values, quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99
FROM $named_values GROUP BY 1, 2
