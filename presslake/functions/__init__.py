"""Column expressions for parsing individual article fields. All of them run in the JVM."""
