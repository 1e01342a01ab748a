"""Export runs and their log: status, gating, outages and recurring drift."""
