"""Column expressions and row-wise projections. All run in the JVM without a shuffle."""
