"""Column expressions: number parsing and exact rounding, text keys and validators, display formats."""
