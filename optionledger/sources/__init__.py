"""Readers: the landed tables, the landing CSV files and published layers."""
