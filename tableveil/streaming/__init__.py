"""Structured Streaming jobs: de-identify and clean feeds as they arrive."""
