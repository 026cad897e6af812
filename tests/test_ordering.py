"""Global ranks over partitioned rows."""

from __future__ import annotations

from leiledger.operators import ordering


def test_ranks_follow_the_order_and_rows_are_shuffled_once(spark, monkeypatch):
    plans = []

    def written(df, job, write=ordering.written_once):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, job)

    monkeypatch.setattr(ordering, "written_once", written)
    rows = spark.createDataFrame([(i * 37 % 101, None if i % 10 else "x") for i in range(101)], "k int, v string")
    ranked = ordering.global_rank(rows, ["v", "k"], "place", partitions=7).collect()
    expected = sorted(rows.collect(), key=lambda r: (r.v is not None, r.k))
    assert [(r.v, r.k) for r in sorted(ranked, key=lambda r: r.place)] == [(r.v, r.k) for r in expected]
    assert sorted(r.place for r in ranked) == list(range(1, 102))
    assert len(plans) == 1 and plans[0].count("Exchange") == 1
