"""Validation, reconciliation and SLA monitoring."""
