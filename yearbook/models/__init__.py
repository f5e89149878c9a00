"""Statistical and machine learning models for panel data."""
