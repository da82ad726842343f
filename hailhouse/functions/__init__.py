"""Column expressions shared by the operators: conversions, wall-clock time and labels."""
