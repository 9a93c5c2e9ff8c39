"""Structured Streaming jobs and the application that runs them together."""
