"""Reusable relational operators: skew-aware joins, aggregates and rankings."""
