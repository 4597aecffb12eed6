"""Lookups, audits and reports on the customer history."""
