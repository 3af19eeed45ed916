SELECT * FROM $flattened
