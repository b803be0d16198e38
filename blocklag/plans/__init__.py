"""Batch jobs that read from the given locations, apply operators and commit the results."""
