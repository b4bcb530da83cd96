"""Readers for the input tables and the pages, archives and CSV files they contain."""
