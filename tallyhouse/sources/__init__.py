"""Sales data sources: Parquet inputs, CSV files, an order warehouse and a seeded generator."""
