"""Column functions on small hand-made rows."""

from pyspark.sql import functions as F

from keyflow.functions.binary import bytes_to_int, int_to_bytes, utf8_text
from keyflow.functions.text import (after_first, first_code_point_bucket, format_record, int_or_zero,
                                    trim_control, utf16_length)
from keyflow.sources.lines import split_key_value


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_or_zero_accepts_only_strict_integers(spark):
    assert one_col(spark, ["+5", "-3", "007"], int_or_zero) == [5, -3, 7]
    bad = [" 5", "5\n", "5.0", "", "2147483648", None, "five", "٣"]
    assert one_col(spark, bad, int_or_zero) == [0] * len(bad)
    assert one_col(spark, ["2147483647", "-2147483648"], int_or_zero) == [2147483647, -2147483648]


def test_utf16_length_and_reverse(spark):
    assert one_col(spark, ["a😀", "é", ""], utf16_length) == [3, 1, 0]
    assert one_col(spark, ["a😀", "reverse"], F.reverse) == ["😀a", "esrever"]


def test_first_name_rules(spark):
    def first_name(c):
        return trim_control(after_first(c))
    got = one_col(spark, ["Summers, Buffy", "a, b, c", "a,", "a,\t b ", "a, b"], first_name)
    assert got == ["Buffy", "b, c", "", "b", " b"]


def test_routing_bucket(spark):
    got = one_col(spark, ["M", "N", "m".upper(), "9", "É", ","], first_code_point_bucket)
    assert got == [0, 1, 0, 0, 1, 0]


def test_format_record_prints_null(spark):
    df = spark.createDataFrame([(1, None)], "k int, v string")
    assert df.select(format_record("key=%s, value=%s", "k", "v")).first()[0] == "key=1, value=null"


def test_int_bytes_round_trip(spark):
    df = spark.createDataFrame([(-2,), (0,), (2147483647,), (-2147483648,), (None,)], "v int")
    rows = df.select("v", F.hex(int_to_bytes("v", 4)).alias("h4"), F.hex(int_to_bytes("v", 8)).alias("h8"),
                     bytes_to_int(int_to_bytes("v", 4), 4).alias("b4"),
                     bytes_to_int(int_to_bytes("v", 8), 8).alias("b8")).collect()
    assert rows[0]["h4"] == "FFFFFFFE" and rows[0]["h8"] == "FFFFFFFFFFFFFFFE"
    for r in rows:
        assert r["b4"] == r["v"] and r["b8"] == r["v"]
    short = spark.createDataFrame([(bytearray(b"\x00\x01\x02"),)], "b binary")
    assert short.select(bytes_to_int("b", 4)).first()[0] is None


def test_utf8_text_rejects_invalid(spark):
    df = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"a\xff"),)], "b binary")
    assert [r[0] for r in df.select(utf8_text("b")).collect()] == ["ok", None]


def test_split_key_value_like_java_split(spark):
    lines = ["apples:2", "a:b:c", "pears : 3", "lemons:", "no colon", "", ":5", "a::b", "a::"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    loads, key, value = split_key_value(F.col("line"))
    got = [tuple(r) for r in df.select(loads, key, value).collect()]
    assert [g[0] for g in got] == [True, True, True, False, False, False, True, True, False]
    assert got[1][1:] == ("a", "b")
    assert got[2][1:] == ("pears ", " 3")
    assert got[6][1:] == ("", "5")
    assert got[7][1:] == ("a", "")
