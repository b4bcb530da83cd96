"""Accounting analyses of the latest filings, excluding duplicate deliveries and superseded filings."""
