"""Column expressions: distances, time parts, payload fields and storage keys."""
