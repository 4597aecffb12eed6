"""Batch jobs: each reads its sources, applies operators and writes the result.

To restart an interrupted job, call it again with the same arguments.
"""
