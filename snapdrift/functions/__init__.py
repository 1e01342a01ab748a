"""Column expressions for text, names, paths, timestamps, SQL literals, name patterns and JSON."""
