"""Structured Streaming jobs. Each can be stopped at any time and resumes exactly where it left off."""
