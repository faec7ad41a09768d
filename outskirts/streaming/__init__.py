"""Streaming jobs. Each stores its checkpoint and tables in a single folder and resumes from it on restart."""
