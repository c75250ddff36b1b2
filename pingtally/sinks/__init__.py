"""Parquet table writers that let a job be interrupted at any point and safely rerun."""
