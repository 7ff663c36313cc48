"""Column expressions shared by the readers and operators.

Everything here builds plain ``pyspark.sql.Column`` expressions, so it runs
inside the JVM and whole-stage code generation; no Python runs per row.
"""

from listingflow.functions.numbers import (
    decimal_text_ok, java_text, number_from_text, repaired_number, float_to_bytes,
    double_to_bytes, float_from_bytes, double_from_bytes,
)
from listingflow.functions.keys import composite_row_key

__all__ = [
    "decimal_text_ok", "java_text", "number_from_text", "repaired_number", "float_to_bytes",
    "double_to_bytes", "float_from_bytes", "double_from_bytes",
    "composite_row_key",
]
