"""Ping ingestion: decode raw uploads, promote live pings and build the long-format table."""
