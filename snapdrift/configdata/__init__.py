"""Mask, sort, script and compare the rows of configuration tables."""
