"""Reusable multi-stage operators built from Spark's DataFrame API."""
