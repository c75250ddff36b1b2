"""Pipelines that keep reports current: backfill, daily load, live refresh, repair and views."""
