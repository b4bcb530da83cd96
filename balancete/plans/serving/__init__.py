"""Dashboard serving layer: pagination, search, statistics and reports over the ranked summary."""
