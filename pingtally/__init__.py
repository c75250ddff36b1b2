"""Spark reports, streaming jobs and analyses for an app's data migration telemetry pings."""
