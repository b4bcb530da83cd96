"""Sinks for job results: exports, reports and versioned tables."""
