"""Structured Streaming jobs.

Every `start_*` function takes `every`, the trigger interval; None processes all available data and stops.
No job drops late-arriving rows, and each resumes from its checkpoint without data loss or duplicates.
"""
