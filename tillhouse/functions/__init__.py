"""Column expressions shared by the operators, and their SQL equivalents."""
