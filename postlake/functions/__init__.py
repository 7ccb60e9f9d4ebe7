"""Column expressions: JSON typing, validation rules, engagement and text helpers."""
