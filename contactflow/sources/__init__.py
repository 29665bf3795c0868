"""Readers and writers: raw tables, delivered CSV files and output tables."""
