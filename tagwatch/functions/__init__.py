"""Column expressions shared by the operators: loose text, exact ratios, severity order, JSON samples."""
