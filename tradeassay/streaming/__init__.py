"""Structured Streaming jobs that update alerts, profiles and models as records arrive."""
