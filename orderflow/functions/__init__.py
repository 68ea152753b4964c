"""Column expressions shared by the operators: text parsing, exact money and seeded draws."""
