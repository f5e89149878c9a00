"""Column expressions for parsing raw text, computing growth metrics and formatting numbers."""
