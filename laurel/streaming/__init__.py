"""Structured Streaming jobs. Late data is never dropped, and each job resumes from its checkpoint on restart."""
