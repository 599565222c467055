"""Epoch strings to whole seconds, timestamps and formatted text.

Chat exports write times as epoch seconds with a six-digit fraction, e.g.
``1643673599.999999``.  A time is the floor of that value read as a decimal
number, so ``1643673599.999999`` is ``2022-01-31 23:59:59``.  Anything other
than an optional sign, digits and an optional fraction (``abc``, ``""``,
``1.6e9``, ``-``) gives null rather than an error.

The floor is taken exactly from the text: the integer part, minus one for a
negative value with a non-zero fraction.  No rounding cast is involved, so a
value just below a whole second never rounds up into the next one.

Days and months assume the session time zone is UTC (``murmur.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An epoch value: optional sign, digits, optional fraction.
EPOCH_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds (bigint, floor) of an epoch string; null if malformed."""
    c = _col(c)
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    negative_fraction = c.startswith("-") & c.rlike(r"\.[0-9]*[1-9]")
    return F.when(c.rlike(EPOCH_PATTERN), whole - F.when(negative_fraction, 1).otherwise(0))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Whole-second timestamp of an epoch string; null if malformed."""
    return F.timestamp_seconds(epoch_seconds(c))


def epoch_to_string(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch string, fraction dropped."""
    return F.date_format(epoch_to_timestamp(c), TIME_FORMAT)


def utc_day(time: Column | str) -> Column:
    """``yyyy-MM-dd`` of a timestamp column."""
    return F.date_format(_col(time), "yyyy-MM-dd")


def utc_month(time: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp column."""
    return F.date_format(_col(time), "yyyy-MM")
