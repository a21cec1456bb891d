"""Reading input tables and writing results: Parquet, CSV, keyed tables and scratch space."""
