"""Schemas, readers and the atomic table writer."""
