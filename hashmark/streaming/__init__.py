"""Structured Streaming jobs that keep stored tables up to date and can resume after a restart."""
