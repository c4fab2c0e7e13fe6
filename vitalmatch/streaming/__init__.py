"""Structured Streaming jobs that process death deliveries and patient extracts as they arrive."""
