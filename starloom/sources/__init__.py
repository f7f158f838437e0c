"""Readers: raw sales tables, CSV deliveries, JDBC tables."""
