"""Warehouse maintenance: merges, history, erasure and derived tables."""
