"""Column expressions shared by the operators, and Spark SQL functions."""
