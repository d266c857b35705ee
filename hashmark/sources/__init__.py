"""Utilities for reading landing files and for writing and registering tables."""
