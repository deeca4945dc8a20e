"""DataFrame operators of the warehouse, grouped by layer."""
