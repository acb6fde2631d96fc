"""Structured Streaming jobs: counts and model kept current, requests answered, hourly volume."""
