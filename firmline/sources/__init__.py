"""I/O for reading the register and writing tables to files and databases."""
