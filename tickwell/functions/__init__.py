"""Column functions that add a derived column to every row, and time literals."""
