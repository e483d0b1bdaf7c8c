"""Batch jobs and reports.

Each job takes a SparkSession and the directory containing the input tables, and returns a DataFrame. Jobs that
write output also take ``output_dir`` and write to named subdirectories of it; if it is omitted, they use a new
directory in the shared scratch space.

Each ``*_sql`` module reimplements the corresponding Spark module in plain DuckDB SQL, as a readable reference
that the tests compare the Spark jobs against.
"""
