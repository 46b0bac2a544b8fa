"""Silver-to-gold loads: the customer dimension (SCD Type 1), product dimension (SCD Type 2) and order fact table."""
