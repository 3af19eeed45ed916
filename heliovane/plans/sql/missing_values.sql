SELECT 'sites' AS table_name, if(name IS NULL, 'no_name', 'no_coordinates') AS reason, count(*) AS n_rows
FROM sites ANTI JOIN $entries USING (site_seq) GROUP BY 2
UNION ALL
SELECT 'raw_readings', reason, count(*) FROM $rejects GROUP BY 2
