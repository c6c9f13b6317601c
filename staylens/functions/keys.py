"""Hotel key expressions.

The weather feed sends the hotel key as text.  Joins compare it with the
numeric stay key, so the text is read as a whole 64-bit number: white space
around, a sign and leading zeros are allowed; any other text, a fraction or a
value out of range gives NULL, which matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hotel_key(id_text: Column | str) -> Column:
    """Numeric hotel key of a weather id text, or NULL when it is not a whole number."""
    return _col(id_text).try_cast("bigint")


def is_canonical_key(id_text: Column | str) -> Column:
    """True exactly when the text is the plain decimal form of a usable key, without a sign."""
    t = _col(id_text)
    k = hotel_key(t)
    return F.coalesce((k >= 0) & (t == k.cast("string")), F.lit(False))


def stripped_text(text: Column | str) -> Column:
    """Text without white space at both ends."""
    return F.regexp_replace(_col(text), r"^\p{javaWhitespace}+|\p{javaWhitespace}+\z", "")


def normalized_text(text: Column | str) -> Column:
    """Text with white space at both ends removed and lower-cased, for loose matching."""
    return F.lower(stripped_text(text))
