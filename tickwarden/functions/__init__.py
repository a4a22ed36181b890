"""Column expressions shared across jobs. String arguments are column names or SQL expressions."""
