"""Structured Streaming jobs. Each incrementally updates a stored result and resumes from its checkpoint on restart."""
