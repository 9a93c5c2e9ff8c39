"""Scheduled batch jobs that maintain stored tables."""
