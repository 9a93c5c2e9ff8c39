"""Readers for stored tables and for the message topic."""
