"""Reports and analyses, as functions that take the `locations` and `readings` DataFrames and return a DataFrame."""
