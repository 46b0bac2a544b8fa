"""A PySpark retail data warehouse: pipelines from raw feeds to silver and gold tables, plus downstream analytics."""
