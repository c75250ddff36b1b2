"""Structured Streaming jobs over the live tables.

Pings can arrive days late, so no job uses a watermark. Regardless of arrival order or micro-batch
boundaries, each job's output converges to the batch result over the same rows.
"""
