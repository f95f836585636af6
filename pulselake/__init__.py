"""Spark jobs that turn wearable readings (steps, heart rate, sleep) into tables, reports and insights."""

__version__ = "0.1.0"
