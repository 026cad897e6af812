"""Catch-ups of any length leave no hole and use no file too many."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from leiledger.sources import coverage, publications

from .compare import assert_same_rows
from .conftest import duck

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
KINDS = ["IntraDay", "LastDay", "LastWeek", "LastMonth"]
STEP = dt.timedelta(hours=8)


def covers(kind: str, published: dt.datetime, time: dt.datetime) -> bool:
    """The rule for one file, with calendar months counted by hand."""
    if kind == "IntraDay":
        return published == time
    if kind == "LastMonth":
        year, month = time.year + time.month // 12, time.month % 12 + 1
        last = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
        return time <= published < time.replace(year=year, month=month, day=min(time.day, last))
    return time <= published < time + dt.timedelta(days=1 if kind == "LastDay" else 7)


def catalogue(spark, files):
    return spark.createDataFrame([(i, "lei", kind, KINDS.index(kind) + 1, at) for i, (kind, at) in enumerate(files)],
                                 "file_id long, feed string, file_kind string, kind_rank int, published_at timestamp")


def plans(spark, files, newest):
    gaps = spark.createDataFrame([("lei", START, newest)], "feed string, since timestamp, newest timestamp")
    return coverage.closing_files(catalogue(spark, files), gaps).selectExpr(
        "(unix_seconds(last_load) - unix_seconds(timestamp'2023-01-01 00:00:00Z')) div 28800 AS step", "file_ids", "uncovered").collect()


def test_gaps_of_1_to_400_days_have_no_hole(spark):
    """Deltas as they are published: every eight hours, daily, weekly and on the first of each month."""
    files = [("IntraDay", START + i * STEP) for i in range(1, 1201)] + [("LastDay", START + dt.timedelta(days=i)) for i in range(1, 401)]
    files += [("LastWeek", START + dt.timedelta(days=7 * i)) for i in range(1, 58)]
    files += [("LastMonth", dt.datetime(2023 + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc)) for m in range(1, 14)]
    got = plans(spark, files, START + 1200 * STEP)
    assert len(got) == 1200
    reach = [{i for i in range(1, 1201) if covers(kind, at, START + i * STEP)} for kind, at in files]
    for row in got:
        assert row.uncovered == 0 and len(row.file_ids) <= 14 + 6 + 7 + 3
        assert set(range(row.step + 1, 1201)) <= set().union(*[reach[i] for i in row.file_ids])


def test_no_smaller_choice_covers_as_much(spark):
    files = [("LastDay", START + 4 * STEP), ("LastDay", START + 5 * STEP), ("IntraDay", START + 7 * STEP), ("LastDay", START + 8 * STEP),
             ("IntraDay", START + 1 * STEP), ("LastWeek", START + 12 * STEP + dt.timedelta(hours=1)), ("IntraDay", START + 12 * STEP)]
    steps = range(1, 14)
    reach = [{i for i in steps if covers(kind, at, START + i * STEP)} for kind, at in files]
    for row in plans(spark, files, START + 13 * STEP):
        wanted = {i for i in steps if i > row.step}
        possible = wanted & set().union(*reach)
        fewest = next(n for n in range(len(files) + 1) for some in itertools.combinations(reach, n)
                      if possible <= set().union(set(), *some))
        assert len(row.file_ids) == fewest and row.uncovered == len(wanted - possible)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_plan_matches_sql(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(coverage.catchup_plan(spark, folder), duck(folder), coverage.CATCHUP_PLAN_SQL)


@pytest.mark.parametrize("days,hours", [(0, 8), (2, 16), (19, 0), (36, 0), (61, 5)])
def test_catchup_covers_the_landed_gap(spark, sf_dir, days, hours):
    since = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc) - dt.timedelta(days=days, hours=hours)
    rows = publications.catchup_files(spark, sf_dir, since).where("feed = 'lei'") \
        .select("file_kind", F.unix_seconds("published_at").alias("s"), "file_id").collect()
    chosen = [(r.file_kind, dt.datetime.fromtimestamp(r.s, dt.timezone.utc)) for r in rows if r.file_id is not None]
    missing = {dt.datetime.fromtimestamp(r.s, dt.timezone.utc) for r in rows if r.file_id is None}
    time = since + STEP
    while time <= dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc):
        assert (time in missing) != any(covers(kind, at, time) for kind, at in chosen)
        time += STEP
    assert chosen
