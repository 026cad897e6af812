"""Sinks: JSON lines leave absent fields out, keyed merges let the last action win."""

from __future__ import annotations

import json
import os
import tempfile
from leiledger.functions.mapping import Publication
from leiledger.sinks import merge


def test_keyed_merge_last_action_wins(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    schema = "k string, seq long, is_delete boolean, v string"
    base_rows = [("a", 1, False, "a1"), ("b", 2, False, "b1"), ("c", 3, False, "c1")]
    base = merge.merge_by_key(None, spark.createDataFrame(base_rows, schema), ["k"], "seq", "is_delete",
                              f"{root}/v1")
    changes = spark.createDataFrame([("a", 4, True, None), ("b", 5, True, None), ("b", 6, False, "b2"),
                                     ("d", 7, False, "d1"), ("d", 8, True, None)], schema)
    out = merge.merge_by_key(base, changes, ["k"], "seq", "is_delete", f"{root}/v2")
    assert sorted((r.k, r.v) for r in out.collect()) == [("b", "b2"), ("c", "c1")]
    assert sorted(r.k for r in spark.read.parquet(f"{root}/v1").collect()) == ["a", "b", "c"]
