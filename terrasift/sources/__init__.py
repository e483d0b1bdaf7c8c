"""Readers for input tables and CSV files, and writers for result tables."""
