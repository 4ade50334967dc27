"""Readers of the channel feed and catalog, Bronze landing, and layer tables."""
