"""Decimal-text codec for 32-bit integer keys and values.

Producers write keys and values as the decimal text of a 32-bit integer.  A
field decodes only when its bytes are exactly an optional sign followed by
ASCII digits and the number fits in a signed 32-bit integer; leading zeros are
allowed.  Spaces, newlines, empty text, non-ASCII digits and invalid UTF-8 do
not decode.  Everything is a built-in expression, so decoding stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(raw: Column | str) -> Column:
    """True when the bytes are an optional sign and ASCII digits, null for null."""
    # Invalid UTF-8 turns into U+FFFD when matched, so it never matches [0-9].
    return _col(raw).cast("string").rlike(INT_TEXT_PATTERN)


def decode_int(raw: Column | str) -> Column:
    """Decode decimal-text bytes to INT; null when null or not decodable.

    After the guard only a sign and ASCII digits remain, and the checked cast
    handles leading zeros and returns null outside the 32-bit range, however
    long the text.  Two cheap operations per field keep the expression small
    when Catalyst inlines it into filters.
    """
    return F.when(is_int_text(raw), _col(raw).cast("string").try_cast("int"))


def encode_int(value: Column | str) -> Column:
    """Encode an INT as decimal-text bytes (minus sign, no plus, no leading zeros)."""
    return _col(value).cast("string").cast("binary")


def utf8_text(raw: Column | str) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(raw).cast("string"))
