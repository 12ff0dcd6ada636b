"""Jobs of the warehouse: lake, vault, mart, metadata-driven layers, checks."""
