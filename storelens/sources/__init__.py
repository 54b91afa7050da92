"""Readers for raw report tables, raw CSV deliveries and stored silver."""
