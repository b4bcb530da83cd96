"""Insurer registry jobs: master records, version history and record linkage."""
