"""Reusable, skew-safe DataFrame transformations. None requires all of a key's rows in one task."""
