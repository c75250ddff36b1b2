"""Exact analyses beyond the dashboard: outcomes, failures, durations, retries and adoption."""
