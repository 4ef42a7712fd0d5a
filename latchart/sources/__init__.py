"""Readers: latency export CSV files and relational databases."""
