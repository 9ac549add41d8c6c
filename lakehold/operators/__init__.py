"""Reusable DataFrame operators: catalog, frames, keyed tables, file trees, audits, JSON lines."""
