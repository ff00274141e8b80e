"""Reading extracts, loading CSV, and writing tables."""
