"""Approximate profiling of statement lines using bounded-size sketches."""
