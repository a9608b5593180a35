"""Structured Streaming jobs that keep a warehouse's tables up to date.

Each job returns its running query. By default it processes all available data and stops; with a trigger
``interval`` such as ``"1 minute"`` it keeps running. Checkpoints are stored in the warehouse, so starting the
same job on the same warehouse resumes it.
"""
