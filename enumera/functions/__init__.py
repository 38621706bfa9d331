"""Column-level helpers: text, dates and numbers, all JVM-side expressions."""
