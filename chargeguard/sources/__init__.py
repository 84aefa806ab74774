"""Readers and writers for transaction tables, score logs and CSV deliveries."""
