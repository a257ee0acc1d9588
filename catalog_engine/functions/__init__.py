"""Column expressions shared by the catalog jobs (all JVM-side built-ins)."""
