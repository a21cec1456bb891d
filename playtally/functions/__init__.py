"""Column expressions for timestamps, plays, text and CSV fields."""
