"""Column expressions: text cleaning, typing and derived clinical fields."""
