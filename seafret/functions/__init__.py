"""Column expressions for strict casts, local time, unit conversion, JSON and the fog rule."""
