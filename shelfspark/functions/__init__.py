"""Column expressions for ratings, vectors and CSV fields."""
