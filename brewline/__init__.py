"""Spark jobs that ingest drink records from CSV deliveries into tables and topics."""

__version__ = "0.1.0"
