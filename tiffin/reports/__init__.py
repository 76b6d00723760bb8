"""Reports on the warehouse layers. Each takes DataFrames and returns one, writing no tables."""
