"""Column expressions: IDs and keys, dates, and field mappings (all JVM-side)."""
