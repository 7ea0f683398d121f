"""Batch jobs that decode, rewrite, audit and monitor stored topics."""
