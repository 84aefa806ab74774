"""Column expressions shared by the operators (JVM-side, code-generated)."""
