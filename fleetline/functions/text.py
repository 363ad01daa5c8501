"""Text expressions: Java-style stripping and case-insensitive suffix tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Java whitespace (Character.isWhitespace): spaces, tabs,
# line breaks, U+2003 and the other Unicode space separators, but not the
# no-break spaces U+00A0, U+2007 and U+202F.
_JAVA_OUTER_WHITESPACE = r"^\p{javaWhitespace}+|\p{javaWhitespace}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_strip(c) -> Column:
    """Null-safe strip of leading and trailing Java whitespace."""
    return F.regexp_replace(_col(c), _JAVA_OUTER_WHITESPACE, "")


def fold_key(c) -> Column:
    """Stripped and lower-cased text, the key that groups spelling variants."""
    return F.lower(java_strip(c))


def ends_with_ci(value, suffix) -> Column:
    """Case-insensitive suffix test with the null rules of a Java string helper.

    A null value matches only a null suffix; an empty suffix matches any
    non-null value.
    """
    value, suffix = _col(value), _col(suffix)
    test = F.endswith(F.lower(value), F.lower(suffix))
    return F.coalesce(test, value.isNull() & suffix.isNull())


def city_state_match(city, state, target_city, target_state) -> Column:
    """True when the stripped city and state end with the target city and state."""
    return ends_with_ci(java_strip(city), target_city) & ends_with_ci(
        java_strip(state), target_state
    )
