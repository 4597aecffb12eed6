"""Skew profiling and skew-aware joins for the postings table."""
