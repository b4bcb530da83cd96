"""Ingestion of records from portal pages, archives and irregular CSV files."""
