"""Columns, file layouts, rules and model configurations for the wine, credit and digit datasets."""
