"""Column functions evaluated inside the JVM (whole-stage codegen, no Python)."""
