"""Stored tables that are updated incrementally from the order change feed."""
