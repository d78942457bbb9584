"""Column expressions for string fields in incident records. They never raise on invalid values."""
