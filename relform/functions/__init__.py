"""Column functions that convert raw feed values to model types."""
