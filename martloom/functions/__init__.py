"""Column expressions for parsing raw fields. All use built-in Spark functions and tolerate malformed input."""
