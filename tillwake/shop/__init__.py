"""Library configuration for the online shop: sources, constraints, tables and rollups."""
