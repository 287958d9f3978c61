"""Readers and writers: source tables, staged CSV extracts, report CSV files and JDBC."""
