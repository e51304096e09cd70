"""Column expressions used by the sales layers."""
