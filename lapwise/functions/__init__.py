"""Column expressions for parsing and cleaning race data. All of them run inside the JVM."""
