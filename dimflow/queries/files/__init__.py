"""CSV import and export of customer data."""
