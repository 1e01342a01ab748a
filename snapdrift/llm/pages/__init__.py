"""Main text extraction for web pages."""
