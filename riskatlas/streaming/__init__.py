"""Structured Streaming jobs over child-record deliveries."""
