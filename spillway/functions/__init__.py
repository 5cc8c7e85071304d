"""Column expressions used across the jobs; all run inside Spark's code generation."""

from spillway.functions.sizes import value_bytes

__all__ = [
    "value_bytes",
]
