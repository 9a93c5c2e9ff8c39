"""Visitor-flow monitoring and analytics for parks and venues, on Apache Spark."""
