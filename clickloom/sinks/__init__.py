"""Sinks for results and for the state of long-running jobs."""
