"""General-purpose DataFrame operators that stay distributed when data is skewed by key, value or location."""
