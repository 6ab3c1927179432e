"""Model fitting and iterative estimation on the cleaned data."""
