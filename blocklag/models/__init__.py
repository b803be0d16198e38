"""Spark ML models that are trained on the stored history, saved, and used to score later transactions."""
