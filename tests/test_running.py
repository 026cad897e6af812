"""The state before each row of a series against one pass in order, also for a series that holds all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from leiledger.functions.ids import sid
from leiledger.operators.running import long_series, running
from leiledger.plans import transform as tr

ARRIVAL = "named_struct('published_at', timestamp_seconds(floor(id / 150000)), 'feed_rank', 0, 'kind_rank', 0, " \
          "'file_id', floor(id / 150000), 'position', id % 150000)"


@pytest.mark.parametrize("part_rows", [1, 3, 10_000])
def test_latest_least_and_places(spark, part_rows):
    rng = random.Random(part_rows)
    rows = [(rng.choice("abc"), i, rng.choice([None, i]), rng.randrange(50)) for i in range(200)]
    df = spark.createDataFrame(rows, "s string, id long, mark long, size long").withColumn("arrival", F.expr(ARRIVAL)).repartition(5)
    out = running(df, "s", {"m": F.col("mark")}, F.col("id"), {"low": F.col("size")}, part_rows=part_rows,
                  closing=F.col("mark"))
    got = {r.id: (r.n, r.is_last, r.opening, r.m and (r.m.n, r.m.value), r.low, r.closing) for r in out.collect()}
    for s in "abc":
        series = [r for r in rows if r[0] == s]
        closing = max((r[2] for r in series if r[2] is not None), default=None)
        for n, row in enumerate(series):
            marks = [(k + 1, r[2]) for k, r in enumerate(series[:n]) if r[2] is not None]
            assert got[row[1]] == (n + 1, n == len(series) - 1, series[0][1], marks[-1] if marks else None,
                                   min((r[3] for r in series[:n]), default=None), closing)


def test_only_long_series_are_cut(spark):
    df = spark.range(300).selectExpr("if(id < 250, 'long', concat('s', id % 9)) s", f"{ARRIVAL} arrival", "id",
                                     "if(id % 3 = 0, id, null) mark", "id % 50 size")
    long = long_series(df, "s", 20)
    assert [r.s for r in long.collect()] == ["long"]
    args = ("s", {"m": F.col("mark")}, F.col("id"), {"low": F.col("size")})
    cut, whole = [running(df, *args, part_rows=20, long=some, closing=F.col("mark")) for some in (None, long)]
    assert whole.columns == cut.columns and sorted(whole.collect()) == sorted(cut.collect())


def test_one_series_of_all_rows_is_spread_over_tasks(spark):
    """400,000 versions of one series, 8,000 of them voids in a row."""
    size = 400_000
    ends = "(id % 7 in (2, 3) or id between 200000 and 207999)"
    df = spark.range(size).selectExpr("'S' as s", f"{ARRIVAL} as arrival", "id", f"{ends} as ends", "concat('v', id) as own",
                                      "cast(null as string) as p_head", "cast(null as string) as p_base", "cast(null as int) as p_voids")
    out = tr._chain(df, "s", F.col("ends"), F.col("own"), "voided").withColumn("task", F.spark_partition_id())
    got = out.select("id", "head_before", "head_after", "is_last", "task").toPandas().sort_values("id")
    heads, head = [], None
    for i in range(size):
        void = i % 7 in (2, 3) or 200_000 <= i < 208_000
        head = sid(head, "voided") if void and head else f"v{i}"
        heads.append(head)
    assert got["head_after"].tolist() == heads and got["head_before"].tolist() == [None, *heads[:-1]]
    assert got["id"][got["is_last"]].tolist() == [size - 1]
    assert got["task"].value_counts().max() < size / 2


def test_lookups_tell_whether_the_entity_moves_on_in_the_run(spark):
    events = spark.createDataFrame([("A", 1, "a1"), ("A", 5, "a2"), ("B", 1, "b1")], "LEI string, id long, head_after string") \
        .withColumn("arrival", F.expr(ARRIVAL))
    lookups = spark.createDataFrame([("s", 1, "A", 3), ("s", 2, "A", 7), ("p", 1, "B", 3), ("p", 2, "C", 7)],
                                    "end string, row_id long, lei string, id long").withColumn("arrival", F.expr(ARRIVAL)).drop("id")
    found = tr.resolve_endpoints(lookups, events.drop("id"), tr.RunState()).collect()
    assert {(r.end, r.row_id): (r.resolved_id, r.moved_to) for r in found} == {
        ("s", 1): ("a1", "a2"), ("s", 2): ("a2", None), ("p", 1): ("b1", None), ("p", 2): (sid("C", "entityStatement"), None)}
