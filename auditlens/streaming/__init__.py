"""Structured Streaming forms of the imports and the continuously maintained reports."""
