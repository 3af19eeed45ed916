SELECT * EXCLUDE (n_hours) FROM $name_index ORDER BY combined_renewable_index DESC, name
