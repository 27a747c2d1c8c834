"""Column functions that take column names or SQL expressions and return a Column."""
