"""Column expressions shared by the models: keys, UTC time and rounding."""
