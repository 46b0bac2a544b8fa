"""Bronze layer: ingestion of landed CSV files and JSON documents from the country service."""
