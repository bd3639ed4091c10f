"""Calls to remote speech and language services from Spark tasks."""
