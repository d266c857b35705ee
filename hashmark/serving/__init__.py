"""Serialization, validation and response generation for JSON scoring requests."""
