"""Column expressions. They run inside the JVM and never start a job."""
