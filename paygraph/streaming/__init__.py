"""Structured Streaming jobs over the payment feed."""
