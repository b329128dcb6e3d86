"""Readers and writers: source tables, class CSV files, stored collections, the run store."""
