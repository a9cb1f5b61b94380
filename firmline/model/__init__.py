"""Column names, schemas and constants for the register and the warehouse built from it."""
