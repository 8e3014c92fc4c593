"""Read input tables, write job outputs and register them in the catalog."""
