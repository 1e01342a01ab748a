"""Normalize and validate the raw database catalogs, and publish them as JSON Lines."""
