"""Batch jobs that read, transform and write warehouse tables."""
