"""Statistical models of failures, durations and client volume.

Spark aggregates pings into each model's sufficient statistics. When numpy processes these inside a
task, their size is either bounded by the date range or component count, or checked explicitly.
"""
