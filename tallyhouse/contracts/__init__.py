"""Data contracts: definitions, table validation and contract inference from data."""
