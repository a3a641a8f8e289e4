"""Skew-resistant DataFrame operations for data in which one key holds a large share of the rows."""
