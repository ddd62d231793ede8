"""Structured Streaming jobs. Each processes all available input and resumes from its checkpoint on the next run."""
