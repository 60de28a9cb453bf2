"""Readers and writers for CSV, Parquet, JSON, stored tables and scratch space."""
