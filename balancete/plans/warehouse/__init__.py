"""Jobs that publish, load, merge and rank the warehouse tables.

The publish, load and merge jobs can share an output directory, in which case each builds on the others' results.
"""
