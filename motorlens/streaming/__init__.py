"""Structured Streaming jobs over the ad topics."""
