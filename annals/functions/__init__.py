"""Column expressions that the operators are built from. All of them run inside the JVM."""
