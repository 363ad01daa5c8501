"""Lenient number and time parsing for feed strings.

Feed values are strings; these expressions turn them into numbers without
failing on junk, so they are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a Java number parser trims: every code point up to U+0020.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"
# What a Java double parser accepts in decimal form: optional sign, NaN,
# Infinity, or digits with an optional point and exponent and an optional
# float/double suffix letter.
_JAVA_DOUBLE = r"^[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)$"
# Whole-number text: optional sign, digits, optional point and digits.
_INT_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Plain decimal or exponent text, the finite numbers the numeric profile counts.
_FINITE_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Valid reading times: epoch milliseconds in [2000-01-01, 2100-01-01) UTC.
EPOCH_MS_MIN = 946_684_800_000
EPOCH_MS_MAX = 4_102_444_800_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    return F.regexp_replace(_col(c), _JAVA_TRIM, "")


def java_double(c) -> Column:
    """Parse a string as a double the way Java does; null when it does not parse.

    Accepts padding, exponents, NaN and Infinity; rejects '45,1', 'n/a' and ''.
    """
    t = java_trim(c)
    plain = F.regexp_replace(F.regexp_replace(t, "[fFdD]$", ""), r"^\+(?=NaN)", "")
    return F.when(t.rlike(_JAVA_DOUBLE), plain.try_cast("double"))


def finite_double(c) -> Column:
    """Trimmed decimal or exponent text as a double; NaN, junk and what is or overflows to Infinity give null."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    value = t.try_cast("double")
    return F.when(t.rlike(_FINITE_TEXT) & (F.abs(value) < float("inf")), value)


def lenient_int(c) -> Column:
    """Whole-number reading of a text, cutting the fraction toward zero.

    Trims whitespace, then requires an optional sign, digits, an optional point
    and digits ('23.9' -> 23, '-5.9' -> -5, '.5' -> 0, '+7' -> 7).  Exponents,
    junk and values outside the 32-bit range give null.
    """
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(_INT_TEXT), whole.try_cast("int"))


def present(c) -> Column:
    """True when the value is non-null and not ''; whitespace counts as present."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def epoch_millis(c) -> Column:
    """Valid reading time in epoch milliseconds, else null."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    ms = F.when(t.rlike(r"^\d+$"), t.try_cast("long"))
    return F.when((ms >= EPOCH_MS_MIN) & (ms < EPOCH_MS_MAX), ms)


def epoch_time(c) -> Column:
    """Valid reading time as a timestamp (UTC instant), else null."""
    return F.timestamp_millis(epoch_millis(c))


def hour_of_millis(ms) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(3_600_000)) * F.lit(3600))


def digits_long(c) -> Column:
    """Trimmed all-digit text as a long, else null."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^\d+$"), t.try_cast("long"))


def delivery_hour(source_file) -> Column:
    """Start of the UTC hour named by the first 'YYYYMMDDTHH' group of a file name."""
    g = F.regexp_extract(_col(source_file), r"(\d{8})T(\d{2})", 0)
    return F.when(
        g != "",
        F.try_make_timestamp(
            F.substring(g, 1, 4).cast("int"),
            F.substring(g, 5, 2).cast("int"),
            F.substring(g, 7, 2).cast("int"),
            F.substring(g, 10, 2).cast("int"),
            F.lit(0),
            F.lit(0).cast("decimal(16,6)"),
            F.lit("UTC"),
        ),
    )
