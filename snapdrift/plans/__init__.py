"""Multi-step jobs that build the snapshot, publish or check it, or do both in one nightly run."""
