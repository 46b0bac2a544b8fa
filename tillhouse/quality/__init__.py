"""Data quality monitoring for incoming feeds and audits of the gold tables."""
