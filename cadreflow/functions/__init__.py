"""Column expressions for the business rules. They read no data and run inside the JVM."""
