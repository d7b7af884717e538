"""Clickstream and order analytics for web shops, written as PySpark DataFrame jobs."""

__version__ = "0.1.0"
