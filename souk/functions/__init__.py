"""Column expressions shared by the operators: field parsing, prices, roles and text matching."""
