"""Text column functions used by the record jobs.

Strings in the logs are Java strings at the producer, so lengths are counted in
UTF-16 code units and numbers are parsed the way ``Integer.valueOf`` does:
an optional sign and ASCII digits only, within the signed 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, anchored at the very end (\z), so a
# trailing newline does not match as it would with $.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Characters removed by a Java-style trim(): code points 0 to 32.
CONTROL_TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    """The value as a 32-bit int when it is a strict decimal integer, else null."""
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def int_or_zero(c) -> Column:
    """Parse like ``Integer.valueOf`` and count anything unparsable (null too) as 0."""
    return F.coalesce(strict_int(c), F.lit(0))


def utf16_length(c) -> Column:
    """String length in UTF-16 code units (an emoji counts 2), as Java's length()."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("long")


def trim_control(c) -> Column:
    """Remove code points 0..32 from both ends, as Java's String.trim()."""
    return F.regexp_replace(_col(c), CONTROL_TRIM_PATTERN, "")


def after_first(c, delimiter: str = ",") -> Column:
    """Everything after the first ``delimiter`` (null when it is absent)."""
    c = _col(c)
    pos = F.instr(c, delimiter)
    return F.when(pos > 0, F.substr(c, pos + len(delimiter)))


def first_code_point_bucket(c, threshold: int = 77) -> Column:
    """0 when the first code point is at most ``threshold`` ('M' is 77), else 1."""
    return F.when(F.ascii(_col(c)) <= threshold, 0).otherwise(1)


def format_record(template: str, *cols) -> Column:
    """``format_string`` over columns; nulls print as the text 'null'."""
    return F.format_string(template, *[_col(c) for c in cols])
