"""Readers for files, URIs, side files and driver frames."""
