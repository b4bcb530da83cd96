"""Trends, benchmarks and market structure, computed from each insurer's totals per period.

Windows and collected lists cover a single insurer's quarters, so they stay small. Computations
over a whole state or period use aggregations or distributed ranking.
"""
