"""Summaries, data quality checks and change data capture for catalogue records."""
