"""Readers for landed tables, remote pages, CSV files, zip archives and databases."""
