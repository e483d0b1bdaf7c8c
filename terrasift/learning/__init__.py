"""Training, validating, tuning and saving habitability classifiers with MLlib."""
