"""Data quality checks for pings: rule violations, unknown codes, and late or missing pings."""
