"""Structured Streaming jobs: continuous preprocessing and crawler detection."""
