"""Readers and writers for input tables, listing pages, the CSV lake, stored tables and databases."""
