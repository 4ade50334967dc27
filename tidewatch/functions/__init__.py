"""Column expressions: payload parsing and typing, time arithmetic, health measures."""
