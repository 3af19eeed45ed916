SELECT * FROM sites
