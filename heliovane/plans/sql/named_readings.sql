SELECT * EXCLUDE (id) FROM $named
