"""Column expressions for bases, CIGARs, SAM flags and tags, and exact arithmetic."""
