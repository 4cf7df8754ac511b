"""Column expressions shared by the operators: zones, text, numbers, periods, checks."""
