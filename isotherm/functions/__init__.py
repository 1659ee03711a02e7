"""Column expressions: strict field parsing, calendar arithmetic, great-circle distances and kernels."""
