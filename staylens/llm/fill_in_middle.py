"""Fill-in-the-middle transformation of training texts.

A text is cut into units, runs of the letters A-Z and a-z or single other
characters, and two cuts between units split it into prefix, middle and suffix.
The parts are written in another order behind markers, so that a model that
reads from left to right learns to fill a gap:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is, for a fixed share of the texts and for those
  that are empty or hold a marker already

One match of the repeated unit against the whole text keeps the end of every
repetition; their number and both cuts are read from that list.  Which form a
text takes and where it is cut depend only on its key and the seed, so a
repeated run or a retried task gives the same result.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")


def cut_units(text: str, one: int, other: int) -> tuple[int, int, int]:
    """Number of units, and the characters before the first and before the second cut.

    Each cut stands after ``number % (units + 1)`` units, the smaller one first.
    """
    ends = _UNITS.fullmatch(text).ends(1)
    first, second = sorted((one % (len(ends) + 1), other % (len(ends) + 1)))
    return len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0


@F.pandas_udf(T.StructType([T.StructField(name, T.IntegerType()) for name in ("units", "first", "second")]))
def _cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cut_units(*row) for row in zip(text, one, other)], columns=["units", "first", "second"])


def _number(digest: Column, group: int) -> Column:
    """One of the digest's groups of eight hexadecimal digits as an unsigned integer."""
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def rearrange(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    spm_percent: int = 20,
) -> DataFrame:
    """Add ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``rearranged`` to each document.

    ``plain_percent`` of the texts stay plain, and ``spm_percent`` of the others
    put the suffix first.  A NULL text counts as empty, a NULL key as an empty
    one.  Plain texts have NULL for ``prefix_chars`` and ``middle_chars``, which
    count characters.  Every other column is kept; those that already have one
    of the new names are replaced.  Repeated rows stay repeated.
    """
    made = ["units", "form", "prefix_chars", "middle_chars", "rearranged"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in made]
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((whole == "") | marked | (_number(digest, 2) % 100 >= 100 - plain_percent), "plain")
        .when(_number(digest, 3) % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    cut = docs.select(F.struct(*kept).alias("doc"), whole.alias("whole"), form.alias("form"), _cuts(whole, _number(digest, 0), _number(digest, 1)).alias("cut"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.substr(F.col("whole"), F.lit(1), first)
    middle = F.substr(F.col("whole"), first + 1, second - first)
    suffix = F.substr(F.col("whole"), second + 1)
    moved = F.col("form") != "plain"
    return cut.select(
        "doc.*",
        F.col("cut.units").cast("long").alias("units"),
        "form",
        F.when(moved, first).cast("long").alias("prefix_chars"),
        F.when(moved, second - first).cast("long").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("whole"))
        .alias("rearranged"),
    )


def restore(rearranged: Column, form: Column) -> Column:
    """The text that :func:`rearrange` was given, from what it wrote and the form."""
    # Texts with markers of their own stay plain, so the first of each marker is the one that was added.
    head = F.substring_index(rearranged, MIDDLE, 1)
    middle = F.substr(rearranged, F.length(head) + len(MIDDLE) + 1)
    body = F.substr(head, F.lit(len(PREFIX) + 1))

    def parts(marker: str) -> tuple[Column, Column]:
        before = F.substring_index(body, marker, 1)
        return before, F.substr(body, F.length(before) + len(marker) + 1)

    prefix, suffix = parts(SUFFIX)
    first_suffix, first_prefix = parts(PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(first_prefix, middle, first_suffix))
        .otherwise(rearranged)
    )
