"""Readers and writers for input tables, CSV files, the warehouse directory and the catalog."""
