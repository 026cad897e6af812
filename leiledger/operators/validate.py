"""Record validation: the first failing rule names why a record is quarantined.

Rules, first applicable wins: ``missing_required`` (a required field is null or
empty text), ``unknown_code`` (an exception category or reason outside the
code lists), ``bad_timestamp`` (the version timestamp does not start with a
real yyyy-MM-dd date).  Rejected records never stop a run; they are written
to a quarantine table with the rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leiledger.functions.dates import has_valid_date
from leiledger.schemas import EXCEPTION_CATEGORIES, REASON_FAMILY, REQUIRED_FIELDS


def _missing(path: str) -> Column:
    c = F.col(path)
    return c.isNull() | (c == F.lit(""))


def quarantine_rule(feed: str) -> Column:
    """Null for a valid record, else the name of the first failing rule."""
    missing = reduce(lambda a, b: a | b, [_missing(p) for p in REQUIRED_FIELDS[feed]])
    stamp = "ContentDate" if feed == "repex" else "Registration.LastUpdateDate"
    rule = F.when(missing, F.lit("missing_required"))
    if feed == "repex":
        unknown = (~F.col("ExceptionCategory").isin(*EXCEPTION_CATEGORIES)
                   | ~F.col("ExceptionReason").isin(*REASON_FAMILY))
        rule = rule.when(unknown, F.lit("unknown_code"))
    return rule.when(~has_valid_date(F.col(stamp)), F.lit("bad_timestamp"))


def with_rule(df: DataFrame, feed: str) -> DataFrame:
    return df.withColumn("quarantine_rule", quarantine_rule(feed))


def valid(df: DataFrame, feed: str) -> DataFrame:
    return df.where(quarantine_rule(feed).isNull())
