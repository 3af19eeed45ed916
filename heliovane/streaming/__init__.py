"""Structured Streaming jobs that keep the store and its summaries up to date.

Backfills arrive months late and must still be included, so no job uses a watermark. Every job produces the same
tables regardless of micro-batch boundaries, batch order or restarts.
"""
