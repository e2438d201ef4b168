"""Typed columns over comma-separated values (schema on read).

A value is split at every delimiter, with no quoting, and must give exactly
as many fields as the declared columns; otherwise the record is malformed.
An empty field is null.  ``int`` fields must be an optional sign and ASCII
digits within 32 bits; ``boolean`` fields 'true' or 'false' in any case;
``string`` fields are kept unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.text import strict_int


def _field(raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, well-formed) for one raw field."""
    empty = raw == ""
    if kind == "string":
        return F.when(~empty, raw), F.lit(True)
    if kind == "int":
        v = strict_int(raw)
        return F.when(~empty, v), empty | v.isNotNull()
    if kind == "boolean":
        low = F.lower(raw)
        v = F.when(low == "true", True).when(low == "false", False)
        return F.when(~empty, v), empty | v.isNotNull()
    raise ValueError(f"unsupported field type {kind!r}")


def parse_delimited(value: Column, columns: Sequence[tuple[str, str]], sep: str = ",") -> tuple[Column, list[Column]]:
    """(well-formed flag, typed field columns) for a delimited value.

    The flag is false for null values as well; callers treat those as deletes
    or skip them.
    """
    fields = F.split(value, re.escape(sep), -1)
    ok = value.isNotNull() & (F.size(fields) == len(columns))
    out = []
    for i, (name, kind) in enumerate(columns):
        raw = F.get(fields, i)
        v, good = _field(raw, kind)
        ok = ok & good
        out.append(v.alias(name))
    return ok, [F.when(ok, c).alias(n) for c, (n, _) in zip(out, columns)]


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    """Columns from a DDL list such as ``"employee_id int, name string"``."""
    cols = []
    for part in ddl.split(","):
        name, kind = part.split()
        cols.append((name.strip(), kind.strip().lower()))
    return cols
