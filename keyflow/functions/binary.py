"""Byte codecs for record keys and values.

Integers are fixed-width big-endian two's complement; text is UTF-8.  Decoders
return null for malformed input so callers can route it to a rejects output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_bytes(c, width: int = 4) -> Column:
    """Big-endian two's complement bytes of an integer column (null stays null)."""
    v = _col(c).cast("long")
    if width == 4:
        v = v.bitwiseAND(F.lit(0xFFFFFFFF))
    elif width != 8:
        raise ValueError("width must be 4 or 8")
    return F.unhex(F.lpad(F.hex(v), 2 * width, "0"))


def bytes_to_int(c, width: int = 4) -> Column:
    """Signed big-endian integer (as bigint) when the value is exactly ``width`` bytes."""
    b = _col(c)
    if width == 8:
        v = F.conv(F.hex(b), 16, -10).cast("long")
    elif width == 4:
        u = F.conv(F.hex(b), 16, 10).cast("long")
        v = F.shiftright(F.shiftleft(u, 32), 32)
    else:
        raise ValueError("width must be 4 or 8")
    return F.when(F.octet_length(b) == width, v)


def utf8_bytes(c) -> Column:
    """UTF-8 encoding of a string column."""
    return F.encode(_col(c), "UTF-8")


def utf8_text(c) -> Column:
    """Decode UTF-8 bytes, or null when they are not valid UTF-8."""
    b = _col(c)
    return F.when(F.is_valid_utf8(b), b.cast("string"))
