SELECT * EXCLUDE (latitude, longitude) FROM $location_index
