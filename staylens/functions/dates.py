"""Date and month column expressions.

Stay and weather files deliver dates as text, and the reports read that text
in two ways:

* **strict**: the text must be exactly ``yyyy-MM-dd`` (four, two and two
  digits with nothing around them) and name a real calendar day;
* **lenient**: Spark's own string-to-date cast, which ignores white space
  around the text, accepts one- or two-digit months and days, drops anything
  after a space or ``T`` following the day and reads a bare year or
  year-month as its first day.

Everything here is a native Column expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four, two and two ASCII digits; \z so that a trailing newline fails.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Blank: empty or only white space, in the sense of Java's Character.isWhitespace.
BLANK_PATTERN = r"^\p{javaWhitespace}*\z"
MONTH_LABEL_FORMAT = "yyyy-MM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """The date named by ``text`` if it is exactly ``yyyy-MM-dd`` and real, else NULL.

    Once the pattern has fixed the shape, Spark's own string-to-date cast
    checks the calendar (no 30 February) about twice as fast as a
    pattern-based parser.
    """
    t = _col(text)
    return F.when(t.rlike(STRICT_DATE_PATTERN), t.try_cast("date"))


def has_date_shape(text: Column | str) -> Column:
    """True when the text is exactly four, two and two digits joined by ``-``.

    Jobs that drop rows without a valid date filter on this first and then
    read the date with :func:`cast_date`: ``strict_date`` is the two together,
    and a filter on the cheap cast alone can be repeated by the optimizer
    without repeating the pattern match.
    """
    return _col(text).rlike(STRICT_DATE_PATTERN)


def cast_date(text: Column | str) -> Column:
    """Spark's string-to-date cast; on text of the strict shape it rejects days that do not exist."""
    return _col(text).try_cast("date")


def lenient_date(text: Column | str) -> Column:
    """Spark's lenient string-to-date reading; text naming no real date gives NULL."""
    return _col(text).try_cast("date")


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or all-white-space text."""
    t = _col(text)
    return t.isNull() | t.rlike(BLANK_PATTERN)


def month_label(day: Column | str) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(day), MONTH_LABEL_FORMAT)


def month_start(day: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(day), "MM")


def days_in_month(day: Column | str) -> Column:
    """Number of calendar days in the date's month."""
    return F.dayofmonth(F.last_day(_col(day)))


def months_between_starts(start_day: Column, end_day: Column) -> Column:
    """Ascending first days of every month from ``start_day``'s to ``end_day``'s.

    Both ends are truncated to their month first, so a span from 31 January to
    1 February covers both months.  Reversed bounds inside one month give that
    month; reversed bounds across months give an empty list.  The span has no
    cap: a mistyped year gives one element per month of the whole span.
    """
    m0, m1 = month_start(start_day), month_start(end_day)
    return F.when(
        m0 <= m1, F.sequence(m0, m1, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def month_index(day: Column | str) -> Column:
    """Months since January of year 0: ``year * 12 + month - 1`` (an int)."""
    d = _col(day)
    return F.year(d) * 12 + F.month(d) - 1


def month_index_label(index: Column | str) -> Column:
    """``yyyy-MM`` label of a month index, built with plain string functions."""
    i = _col(index)
    year = F.lpad(F.floor(i / 12).cast("string"), 4, "0")
    month = F.lpad((i % 12 + 1).cast("string"), 2, "0")
    return F.concat(year, F.lit("-"), month)


def month_index_span(start_day: Column | str, end_day: Column | str) -> Column:
    """Ascending month indexes from ``start_day``'s month to ``end_day``'s; empty when reversed across months."""
    i0, i1 = month_index(start_day), month_index(end_day)
    return F.when(i0 <= i1, F.sequence(i0, i1)).otherwise(F.array().cast("array<int>"))


def stay_month_span(
    start_text: Column | str,
    end_text: Column | str,
    start_day: Column | str,
    end_day: Column | str,
    on_invalid: str = "error",
) -> Column:
    """Month indexes a stay touches, given its date texts and their strict dates.

    Same rules as :func:`month_labels`.  Passing the dates parsed once in an
    earlier projection keeps each date text from being parsed once per use.
    """
    if on_invalid not in ("error", "skip"):
        raise ValueError("on_invalid must be 'error' or 'skip'")
    s, e, d0, d1 = _col(start_text), _col(end_text), _col(start_day), _col(end_day)
    empty = F.array().cast("array<int>")
    blank = is_blank(s) | is_blank(e)
    invalid = d0.isNull() | d1.isNull()
    bad = _invalid_stay_error(s, e).cast("array<int>") if on_invalid == "error" else empty
    return F.when(blank, empty).when(invalid, bad).otherwise(month_index_span(d0, d1))


def _invalid_stay_error(s: Column, e: Column) -> Column:
    return F.raise_error(
        F.concat(
            F.lit("invalid stay date: "),
            F.coalesce(s, F.lit("NULL")),
            F.lit(" / "),
            F.coalesce(e, F.lit("NULL")),
        )
    )


def month_labels(
    start_text: Column | str, end_text: Column | str, on_invalid: str = "error"
) -> Column:
    """Ascending ``yyyy-MM`` labels of the months a stay touches.

    The labels run from the check-in month to the check-out month inclusive, so
    a check-out on the 1st still counts.  A blank date on either side gives an
    empty list.  A non-blank date that is not strictly ``yyyy-MM-dd`` and real
    either stops the query (``on_invalid="error"``) or gives an empty list
    (``on_invalid="skip"``).  The result is never NULL.

    As one self-contained expression it parses each date where it is used;
    over large tables prefer :func:`stay_month_span` on dates parsed once in
    an earlier projection, as the stay operators do.
    """
    s, e = _col(start_text), _col(end_text)
    span = stay_month_span(s, e, strict_date(s), strict_date(e), on_invalid)
    return F.transform(span, lambda i: month_index_label(i))
