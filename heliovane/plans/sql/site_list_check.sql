WITH judged AS (
    SELECT site_seq, min(site_seq) OVER (PARTITION BY name, lat, lon) AS lowest,
           CASE WHEN site_seq NOT IN (SELECT site_seq FROM $entries) THEN 'incomplete'
                WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'off_globe'
                WHEN lowest < site_seq THEN 'repeated' ELSE 'ok' END AS status
    FROM sites
)
SELECT site_seq, status, CASE WHEN status IN ('ok', 'repeated') THEN lowest END AS first_seq FROM judged
