"""Spark jobs for confirmation-time analytics on Bitcoin-style networks."""
