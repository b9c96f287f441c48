"""I/O for tables, mail folders, model files, published outputs and scratch space."""
