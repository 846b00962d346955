"""Column expressions for labels, numbers, periods and deterministic random values. All run natively in the JVM."""
