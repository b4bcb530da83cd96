"""Spark jobs over the quarterly accounting statements of Brazilian health-plan insurers."""

__version__ = "0.1.0"
