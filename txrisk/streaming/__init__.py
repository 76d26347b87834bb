"""Structured Streaming jobs for incoming deliveries and uploads."""
