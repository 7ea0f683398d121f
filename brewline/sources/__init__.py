"""Data sources and sinks: tables, topics, CSV deliveries, databases and brokers."""
