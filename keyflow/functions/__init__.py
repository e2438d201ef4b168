"""Column expressions: text predicates and rewrites, byte codecs and Avro.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it runs inside whole-stage code generation with no Python on the executors.
"""

from keyflow.functions.text import (
    after_first,
    first_code_point_bucket,
    format_record,
    int_or_zero,
    strict_int,
    trim_control,
    utf16_length,
)
from keyflow.functions.binary import (
    bytes_to_int,
    int_to_bytes,
    utf8_bytes,
    utf8_text,
)

__all__ = ["after_first", "bytes_to_int", "first_code_point_bucket", "format_record", "int_or_zero",
           "int_to_bytes", "strict_int", "trim_control", "utf16_length", "utf8_bytes", "utf8_text"]
