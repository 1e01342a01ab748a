"""I/O for fleet input tables, job output, scratch storage, text files and directory trees."""
