"""Structured Streaming jobs.

Each job watches an input table for new files, stores its tables and checkpoint under ``output_dir``, and returns
its result table once all available data is processed. Restarting a job with the same ``output_dir`` resumes it.
"""
