"""Storage for the warehouse's Parquet tables, run history and shared scratch space."""
