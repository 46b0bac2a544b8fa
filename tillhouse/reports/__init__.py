"""Reports on the gold tables. Monetary values remain decimals until the final projection."""
