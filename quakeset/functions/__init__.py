"""Column-expression helpers shared by every source: missing values, casts and times."""
