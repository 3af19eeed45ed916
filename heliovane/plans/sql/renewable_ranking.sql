SELECT (rank() OVER (ORDER BY round(combined_renewable_index, 6) DESC))::INT AS rank, name, combined_renewable_index
FROM $name_index
