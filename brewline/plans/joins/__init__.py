"""Batch joins of the drink and nutrition topics, and join coverage reports."""
