"""Column expressions for timestamps, twilight, geometry, signals and text. All run in the JVM."""
