"""Generate T-SQL from catalogs: one deterministic definition script per object."""
