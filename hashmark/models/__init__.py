"""Fitting, storing, scoring and explaining regression trees."""
