"""Column expressions shared by the operators: roles, distances and vectors."""
