"""Micro-batch jobs that read the stored tables as streaming sources."""
