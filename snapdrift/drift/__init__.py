"""Drift detection between snapshots and the stored file tree, and between environments."""
