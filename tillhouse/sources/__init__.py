"""Readers and writers for CSV layers, published Parquet tables, extracts and scratch space."""
