"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` that reads from one data directory.

Queries that write use a temporary warehouse and return the stored data. Most queries have a matching
``*_SQL`` constant: a DuckDB reference query that the tests compare results against.
"""
