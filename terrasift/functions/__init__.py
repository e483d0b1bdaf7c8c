"""Row-level column expressions that use only built-in Spark functions."""
