"""Query operators: DataFrame-in, DataFrame-out functions grouped by subject."""
