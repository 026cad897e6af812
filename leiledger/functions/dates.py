"""Dates and instants from register timestamp text.

Timestamps are kept as the text received, because that text is hashed into
statement IDs.  A calendar date is the date written in the text, in the offset
the text carries; casting to a timestamp first could shift the day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def has_valid_date(ts) -> Column:
    """True when the text starts with a real yyyy-MM-dd date."""
    text = _c(ts)
    return (F.coalesce(text.rlike(_DATE_PREFIX), F.lit(False))
            & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull())


def calendar_date(ts) -> Column:
    """The yyyy-MM-dd written at the start of the text, or null if it is not a date."""
    return F.when(has_valid_date(ts), F.substring(_c(ts), 1, 10))


def first10(ts) -> Column:
    """The first ten characters, used verbatim as a statement date."""
    return F.substring(_c(ts), 1, 10)


def instant(ts) -> Column:
    """The timestamp the text denotes, offset applied; null when unparsable."""
    text = F.regexp_replace(_c(ts), "Z$", "+00:00")
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSSXXX")),
    )
