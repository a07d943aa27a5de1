"""Column expressions shared by the jobs (built-in functions where possible)."""
