"""Column expressions shared by the operators: text, scoring and selection."""
