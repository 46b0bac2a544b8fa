"""Machine learning models trained on warehouse data. Predictive models are evaluated on holdout data."""
