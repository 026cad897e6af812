"""The rebuilt full copy and the changes between company versions, on landed tables and made-up rows."""

from __future__ import annotations

import pytest

from leiledger.plans import company_changes as cc
from leiledger.plans import full_copy as fc

from .compare import assert_same_rows
from .conftest import duck


@pytest.mark.parametrize("query,sql", [(fc.rebuild_full_copy, fc.REBUILD_FULL_COPY_SQL),
                                       (cc.company_changes, cc.COMPANY_CHANGES_SQL)],
                         ids=["full_copy", "company_changes"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, query, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_an_exception_leaves_only_by_a_later_deletion_with_its_reason(spark):
    rows = [("a", "R1", 1, False), ("a", "R2", 2, False), ("a", "R1", 3, True),   # another reason's deletion
            ("b", "R1", 1, False), ("b", "R1", 2, True),
            ("c", "R1", 1, True), ("c", "R1", 2, False),
            ("d", "R1", 1, False), ("d", "R2", 2, False), ("d", "R2", 3, True)]   # the earlier one doesn't return
    versions = spark.createDataFrame(rows, "record_key string, reason string, arrival int, deleted boolean").selectExpr(
        "*", "concat(reason, '_', arrival) version_key", "1 file_id", "arrival position")
    assert sorted((r.record_key, r.version_key) for r in fc.standing(versions, "repex").collect()) \
        == [("a", "R2_2"), ("c", "R1_2")]


def test_changed_fields_tell_null_from_empty(spark):
    kind = "struct<A:struct<B:string,C:string>,D:string,L:array<string>>"
    row = lambda old, new: (old, new)
    pairs = spark.createDataFrame([
        row(((None, "x", []),), (("b", None), "X", None)), row(((("b", ""), "x", ["1"]),), (("b", None), "x", ["1"])),
        row(((None, "x", None),), ((None, None), "x", None))],
        f"before struct<E:{kind}>, E {kind}")
    got = cc.changed_fields(pairs, ["E"], "before", []).collect()
    assert sorted(tuple(r) for r in got if r.field != "E.D") \
        == [("E.A.B", None, "b"), ("E.A.C", "", None), ("E.L", None, None)]
    assert [tuple(r) for r in got if r.field == "E.D"] == [("E.D", "x", "X")]
