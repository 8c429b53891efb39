"""Structured Streaming jobs over the fetch log and the price history."""
