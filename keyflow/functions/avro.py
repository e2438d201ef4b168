"""Avro binary encoding of flat records, as Spark column expressions.

Registry-framed records are a zero magic byte, a 4-byte big-endian schema id
and the Avro binary body written with that schema.  Bodies of flat records
(``int``, ``long``, ``boolean`` and ``string`` fields) are encoded and decoded
here with built-in functions only, so the work stays in the JVM and scales
with the data; the ``{schema id: writer schema}`` map comes from the small
schema registry table.

Decoding walks the fields in order, one projection per field, each step
reading the current position and producing the field and the next position.
A body is accepted only when every field decodes and the last position is
exactly the body length.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.binary import bytes_to_int

SUPPORTED_TYPES = ("int", "long", "boolean", "string")
_MAX_VARINT = {"int": 5, "long": 10}


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    default: object = None
    has_default: bool = False


def parse_record_schema(schema_json: str) -> list[Field]:
    """Fields of a flat Avro record schema given as JSON text."""
    schema = json.loads(schema_json)
    if schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    fields = []
    for f in schema["fields"]:
        t = f["type"]
        if t not in SUPPORTED_TYPES:
            raise ValueError(f"unsupported field type {t!r} in {f['name']!r}")
        fields.append(Field(f["name"], t, f.get("default"), "default" in f))
    return fields


def spark_type(avro_type: str) -> str:
    return {"int": "int", "long": "bigint", "boolean": "boolean", "string": "string"}[avro_type]


# ---------------------------------------------------------------- encoding

def _zigzag(n: Column) -> Column:
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _varint_hex(u: Column, max_bytes: int = 10) -> Column:
    """Hex text of the variable-length encoding of an unsigned long."""
    parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(u, 7 * i)
        more = F.shiftrightunsigned(u, 7 * (i + 1)) != 0
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        hexbyte = F.lpad(F.hex(byte), 2, "0")
        parts.append(hexbyte if i == 0 else F.when(rest != 0, hexbyte))
    return F.concat_ws("", *parts)


def _field_hex(value: Column, avro_type: str) -> Column:
    if avro_type in ("int", "long"):
        return _varint_hex(_zigzag(value))
    if avro_type == "boolean":
        return F.when(value, F.lit("01")).otherwise(F.lit("00"))
    if avro_type == "string":
        data = F.encode(value, "UTF-8")
        return F.concat(_varint_hex(_zigzag(F.octet_length(data))), F.hex(data))
    raise ValueError(avro_type)


def encode_body(fields: Sequence[Field], values: Mapping[str, Column]) -> Column:
    """Avro binary body of a record; null when a (non-nullable) field is null."""
    return F.unhex(F.concat(*[_field_hex(values[f.name], f.type) for f in fields]))


def frame(schema_id: int, body: Column) -> Column:
    """Registry frame: magic byte 0, 4-byte big-endian schema id, body."""
    header = "00" + format(schema_id, "08X")
    return F.concat(F.unhex(F.lit(header)), body)


# ---------------------------------------------------------------- decoding

def frame_schema_id(value: Column) -> Column:
    """The signed 4-byte schema id of a frame (null when shorter than 5 bytes)."""
    return F.when(F.octet_length(value) >= 5, bytes_to_int(F.substr(value, F.lit(2), F.lit(4)), 4))


def frame_magic_ok(value: Column) -> Column:
    return (F.octet_length(value) >= 5) & (F.hex(F.substr(value, F.lit(1), F.lit(1))) == "00")


_TYPE_CODE = {"int": 0, "long": 1, "boolean": 2, "string": 3}


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
    return F.get(F.transform(F.array(value), body), 0)


def _read_varint(data: Column, pos: Column, body) -> Column:
    """Call ``body`` with the struct (raw, len, done) of the varint at 0-based ``pos``.

    ``done`` is false when none of the next ten bytes ends the varint.  Only
    those bytes are looked at, so a body is decoded in time linear in its
    length.
    """
    def from_bytes(bs: Column) -> Column:
        # ISO-8859-1 maps every byte to the character with the same code, which ``ascii`` returns.
        text = F.decode(bs, "ISO-8859-1")
        b = [F.when(F.octet_length(bs) > i, F.ascii(F.substr(text, F.lit(i + 1), F.lit(1)))) for i in range(10)]
        length = F.when(b[0] < 128, F.lit(1))
        for i in range(1, 10):
            length = length.when(b[i] < 128, F.lit(i + 1))

        def assemble(ln: Column) -> Column:
            raw = F.lit(0).cast("long")
            for i in range(10):
                part = F.shiftleft(F.coalesce(b[i], F.lit(0)).bitwiseAND(F.lit(0x7F)).cast("long"), 7 * i)
                raw = raw.bitwiseOR(F.when(ln > i, part).otherwise(F.lit(0).cast("long")))
            return F.struct(raw.alias("raw"), F.coalesce(ln, F.lit(0)).alias("len"),
                            ln.isNotNull().alias("done"))
        return _let(length, assemble)
    return _let(_let(F.substr(data, pos + 1, F.lit(10)), from_bytes), body)


def _unzigzag_int(raw: Column) -> Column:
    u = raw.bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftright(u, 1).bitwiseXOR(-(u.bitwiseAND(F.lit(1))))


def _unzigzag_long(raw: Column) -> Column:
    return F.shiftrightunsigned(raw, 1).bitwiseXOR(-(raw.bitwiseAND(F.lit(1))))


def _step(body: Column, n: Column):
    """Fold step decoding one field; the state is (pos, nums, strs)."""
    def step(acc: Column, code: Column) -> Column:
        pos = acc["pos"]

        def with_varint(v: Column) -> Column:
            valid, raw, length = v["done"], v["raw"], v["len"]
            num = (F.when(code == 0, F.when(valid & (length <= 5), _unzigzag_int(raw)))
                   .when(code == 1, F.when(valid, _unzigzag_long(raw)))
                   .when(code == 2, F.when(valid & (length == 1) & (raw <= 1), raw)))
            size = _unzigzag_long(raw)
            start = pos + length
            fits = valid & (size >= 0) & (size <= n - start)  # a corrupt size may be near 2**63: never add to it
            data = F.substr(body, (start + 1).cast("int"), F.when(fits, size).cast("int"))
            text_ok = (code == 3) & fits & F.is_valid_utf8(data)
            text = F.when(text_ok, data.cast("string"))
            next_pos = (F.when(code == 3, F.when(text_ok, start + F.when(fits, size)))
                        .otherwise(F.when(num.isNotNull(), start))).cast("int")
            return F.struct(next_pos.alias("pos"),
                            F.concat(acc["nums"], F.array(num)).alias("nums"),
                            F.concat(acc["strs"], F.array(text)).alias("strs"))

        return _read_varint(body, pos, with_varint)
    return step


def decode_body(body: Column, fields: Sequence[Field]) -> Column:
    """Fold state ``(pos, nums, strs)`` after decoding a body written with ``fields``.

    One SQL ``aggregate`` folds over the field list, so the expression size
    does not grow with the number of fields.  ``nums[i]`` / ``strs[i]`` hold
    field i (by type); the body decoded completely when ``pos`` equals its
    length (``pos`` is null after any invalid field).
    """
    n = F.octet_length(body)
    codes = F.array(*[F.lit(_TYPE_CODE[f.type]) for f in fields])
    init = F.struct(F.lit(0).alias("pos"), F.array().cast("array<bigint>").alias("nums"),
                    F.array().cast("array<string>").alias("strs"))
    return F.aggregate(codes, init, _step(body, n))


def _field_value(decoded: Column, index: int, field: Field) -> Column:
    if field.type == "string":
        return F.get(decoded["strs"], index)
    v = F.get(decoded["nums"], index)
    return (v == 1) if field.type == "boolean" else v.cast(spark_type(field.type))


def decode_frames(df: DataFrame, value: str, schema_id: str,
                  writers: Mapping[int, Sequence[Field]], reader: Sequence[Field],
                  prefix: str = "") -> DataFrame:
    """Decode framed bodies written with any of ``writers`` into ``reader`` fields.

    Adds one column per reader field (named ``prefix + name``) and
    ``_avro_ok``: the id is one of ``writers`` and the body decodes to
    exactly its length with valid UTF-8.  A reader field missing from the
    writer schema takes its default.  Other columns pass through.
    """
    val = F.col(value)
    df = df.withColumn("_av_body", F.when(frame_magic_ok(val), F.substr(val, F.lit(6))))
    body = F.col("_av_body")
    sid = F.col(schema_id)
    decoded = F.lit(None).cast("struct<pos:int,nums:array<bigint>,strs:array<string>>")
    for wid, fields in writers.items():
        decoded = F.when(sid == wid, decode_body(body, fields)).otherwise(decoded)
    # A one-element explode makes the decoded state a generator output:
    # filters on the decoded fields cannot be pushed below it and re-inline
    # the decoding, so each body is decoded once.
    out = df.select("*", F.explode(F.array(decoded)).alias("_av_dec"))
    dec = F.col("_av_dec")
    ok = F.coalesce(dec["pos"] == F.octet_length(body), F.lit(False))
    cols = {"_avro_ok": ok}
    for field in reader:
        expr = F.lit(None).cast(spark_type(field.type))
        for wid, fields in writers.items():
            index = {f.name: i for i, f in enumerate(fields)}
            src = (_field_value(dec, index[field.name], field) if field.name in index
                   else F.lit(field.default).cast(spark_type(field.type)))
            expr = F.when(sid == wid, src).otherwise(expr)
        cols[prefix + field.name] = F.when(ok, expr)
    return out.withColumns(cols).drop("_av_dec", "_av_body")
