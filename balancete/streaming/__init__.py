"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all available files and returns its table. When rerun with the same
``output_dir``, it resumes from its checkpoint. Results don't depend on batch boundaries, arrival
order or restarts. There are no watermarks, because files arrive months late and none may be
dropped.
"""
