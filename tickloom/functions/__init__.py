"""Column expressions for timestamps, prices and JSON values."""
