SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(DISTINCT location_id) AS n_locations,
       count(*) AS n_hours, avg(solar_rad_wm2) + 100 * avg(wind_speed_ms) AS combined_renewable_index,
       first(location_id ORDER BY round(own.combined_renewable_index, 6) DESC, location_id) AS best_location_id
FROM weather_hourly JOIN $location_index own USING (location_id) WHERE $has_both GROUP BY 1, 2
