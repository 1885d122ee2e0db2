"""Column expressions shared across jobs. All run in the JVM, without Python UDFs."""
