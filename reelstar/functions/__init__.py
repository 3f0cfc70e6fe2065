"""Scalar column expressions used by the builds and the dashboard views.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's ``str.isspace`` accepts (and ``str.strip``
# removes): the ASCII controls TAB..CR, the four information separators
# U+001C..U+001F, space, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, the
# typographic spaces U+2000..U+200A, LINE and PARAGRAPH SEPARATOR, NARROW
# NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def strip_whitespace(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace; inner text stays."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_email(c: Column | str) -> Column:
    """Email as stored in the customer dimension: stripped, then lower-cased."""
    return F.lower(strip_whitespace(c))


def day_of(c: Column | str) -> Column:
    """Calendar day of a zone-less timestamp (the time of day is dropped)."""
    return F.to_date(_col(c))


def month_number(day: Column | str) -> Column:
    """Month 1..12 of a date, without its year."""
    return F.month(_col(day)).cast("int")


def iso_week(day: Column | str) -> Column:
    """ISO-8601 week 1..53 of a date, without its ISO year."""
    return F.weekofyear(_col(day)).cast("int")


def mean_of(total: Column, n: Column) -> Column:
    """``total / n`` as a double; null when ``n`` is zero or ``total`` is null."""
    return F.try_divide(total.cast("double"), n)


def money_text(c: Column | str) -> Column:
    """``$`` and the value with two decimals and comma thousands separators."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def plain_money_text(c: Column | str) -> Column:
    """``$`` and the value with two decimals, no separators.

    ``format_number`` rounds the exact binary value half-to-even, as Python's
    ``'.2f'`` format does, so 0.125 gives ``0.12``.
    """
    return F.concat(F.lit("$"), F.replace(F.format_number(_col(c), 2), F.lit(","), F.lit("")))


def count_text(c: Column | str) -> Column:
    """An integer with comma thousands separators."""
    return F.format_number(_col(c), 0)
