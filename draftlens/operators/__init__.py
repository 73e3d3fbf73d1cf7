"""Reusable table operations built from Spark's DataFrame API."""
