"""Incremental versions of the page, season and consensus jobs on Structured Streaming."""
