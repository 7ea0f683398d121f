"""Streaming jobs. Each ``start_*`` takes a ``Run`` and resumes from its checkpoint."""
