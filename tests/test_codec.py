"""Decoding and encoding of decimal-text keys and values, and text rendering."""

import datetime as dt

from streamledger.functions import decode_int, encode_int, utf8_text


def _decode_all(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw binary")
    return [row[0] for row in df.select(decode_int("raw")).collect()]


def test_decode_accepts_signs_and_leading_zeros(spark):
    raws = [b"1", b"-7", b"+5", b"007", b"2147483647", b"-2147483648", b"-0", b"0000000000000042"]
    assert _decode_all(spark, raws) == [1, -7, 5, 7, 2147483647, -2147483648, 0, 42]


def test_decode_rejects_malformed_text(spark):
    # Deliberately malformed keys and values, made up for this test.
    raws = [b"", b"abc", b"1.0", b" 1", b"1\n", b"2147483648", b"-2147483649", b"\xff",
            b"+", b"-", b"1 2", "٣".encode(), b"\xc0\xb1", b"99999999999999999999", None]
    assert _decode_all(spark, raws) == [None] * len(raws)


def test_decode_long_value_is_rejected(spark):
    long_digits = b"9" * 12_000
    assert _decode_all(spark, [long_digits]) == [None]


def test_encode_round_trips(spark):
    df = spark.createDataFrame([(v,) for v in [0, -5, 42, 2147483647, -2147483648, None]], "v int")
    out = df.select(encode_int("v").alias("b")).select(decode_int("b").alias("v"), "b").collect()
    assert [r.v for r in out] == [0, -5, 42, 2147483647, -2147483648, None]
    assert bytes(out[1].b) == b"-5"


def test_utf8_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"ok",), (b"\xff1",), (None,)], "raw binary")
    got = [r[0] for r in df.select(utf8_text("raw")).collect()]
    assert got == ["ok", "�1", None]
