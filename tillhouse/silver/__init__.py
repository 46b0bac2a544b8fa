"""Bronze-to-silver processing: validate, deduplicate and enrich deliveries, and quarantine rejected rows."""
