"""Deterministic snapshots and drift detection for a database fleet, built on Spark."""

__version__ = "0.1.0"
