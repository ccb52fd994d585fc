"""Column expressions shared by batch and streaming jobs. All run inside the
JVM as built-in Spark expressions."""
