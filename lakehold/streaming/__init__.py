"""Structured Streaming jobs over upload folders: keyed upserts, running totals, windows, dedup and sync."""
