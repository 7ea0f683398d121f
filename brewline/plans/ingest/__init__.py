"""Product ingestion from CSV deliveries into tables, databases and topics."""
