"""Scalable query plan utilities: skew-resistant joins, ordering and lineage truncation."""
