"""Data quality audits for raw and warehouse data."""
