"""Transformations of the layers: bronze, silver, gold, reports, quality checks and analytics."""
