"""Column expressions. All use Spark SQL built-ins, so they run in the JVM for both batch and streaming queries."""
