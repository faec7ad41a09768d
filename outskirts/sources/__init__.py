"""I/O for input tables, text files, streams, result tables and scratch storage."""
