"""Column-level functions: codes, class labels, display texts, geometry."""
