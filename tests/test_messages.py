"""Mixed-stream decoding against SQL, and the shape check against a plain-Python checker."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leiledger.schemas import REQUIRED_FIELDS
from leiledger.session import new_output_dir
from leiledger.sources import messages as msg

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    (msg.classify_records, msg.CLASSIFY_RECORDS_SQL),
    (msg.json_record_scan, msg.JSON_RECORD_SCAN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_messages_match_sql(spark, sf_dir, odd_dir, query, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(query(spark, folder), duck(folder), sql)


def _kind(obj):
    if obj.get("Entity") is not None:
        return "lei"
    if obj.get("Relationship") is not None:
        return "rr"
    if obj.get("ExceptionCategory") is not None:
        return "repex"
    return None


def _extra(value, shape) -> bool:
    if isinstance(value, list):
        return any(_extra(v, shape.elementType if isinstance(shape, T.ArrayType) else shape) for v in value)
    if not isinstance(value, dict):
        return False
    fields = {f.name: f.dataType for f in shape.fields} if isinstance(shape, T.StructType) else {}
    return any(k not in fields or _extra(v, fields[k]) for k, v in value.items())


def _missing(obj, path) -> bool:
    cur = obj
    for part in path.split("."):
        if not isinstance(cur, dict):
            return True
        cur = cur.get(part)
    return cur is None or cur == ""


def expected_verdict(payload: str) -> str:
    try:
        obj = json.loads(payload)
    except ValueError:
        return "unparsable"
    if not isinstance(obj, dict):
        return "unparsable"
    kind = _kind(obj)
    if kind is None:
        return "unknown_kind"
    if _extra(obj, msg.kind_shapes()[kind]):
        return "undeclared_field"
    if any(_missing(obj, p) for p in REQUIRED_FIELDS[kind]):
        return "missing_required"
    return "ok"


# Made-up payloads for the test: odd shapes the landed stream may not hold.
ODD_PAYLOADS = [
    '{"LEI":"X1","ExceptionCategory":"DIRECT_ACCOUNTING_CONSOLIDATION_PARENT",'
    '"ExceptionReason":"NO_LEI","ContentDate":"2023-09-01T00:00:00Z"}',
    '{"LEI":"X1","ExceptionCategory":"DIRECT_ACCOUNTING_CONSOLIDATION_PARENT",'
    '"ExceptionReason":"","ContentDate":"2023-09-01T00:00:00Z"}',
    '{"LEI":"X1","ExceptionCategory":"C","ExceptionReason":"R","ContentDate":"D",'
    '"Extension":{"Deletion":{"DeletedAt":"x","Why":"y"}}}',
    '{"Relationship":{"StartNode":{"NodeID":"A"},"EndNode":{"NodeID":"B"},"RelationshipType":"T",'
    '"RelationshipPeriods":[{"StartDate":"s","Extra":1}]},'
    '"Registration":{"LastUpdateDate":"d","RegistrationStatus":"PUBLISHED","ValidationSources":"v"}}',
    '{"Entity":{"LegalName":{"name":"x"}},"LEI":"L"}',
    '{"Entity":{"LegalName":[{"name":"x"}]},"LEI":"L"}',
    # Lists of mixed values: their keys do not show in the shape's name, so each is judged on its own.
    '{"Relationship":{"RelationshipPeriods":[{"StartDate":"s"},1]}}',
    '{"Relationship":{"RelationshipPeriods":[{"Extra":"s"},1]}}',
    '{"Relationship":{"RelationshipPeriods":[{"Extra":{"StartDate":1}},{"Extra":2}]}}',
    '{"ExceptionCategory":"C","a key, with: <signs>`":1}',
    '{"entity":{},"ExceptionCategory":"C"}',
    '{"LEI":"X1","ExceptionCategory":"C"}, {"LEI":"X2"}',
    "",
    '{"Entity":null,"ExceptionCategory":null}',
    '{"flush":true}',
    '[1,2]',
    '{"LEI":"X1"',
    '{"LEI":"X1"} trailing',
]


def test_verdicts_match_plain_checker(spark, sf_dir):
    landed = msg.distinct_messages(spark.read.parquet(f"{sf_dir}/feed_messages.parquet")) \
        .select("seq", "payload")
    extra = spark.createDataFrame([(-(i + 1), p) for i, p in enumerate(ODD_PAYLOADS)],
                                  "seq long, payload string")
    df = landed.unionByName(extra)
    root = new_output_dir(spark, "verdicts")
    got = {r.seq: r.verdict for r in msg.checked_messages(spark, df, root).collect()}
    want = {r.seq: expected_verdict(r.payload) for r in df.collect()}
    assert got == want
    assert {"ok", "unparsable", "unknown_kind", "undeclared_field", "missing_required"} <= set(got.values())


def test_each_shape_is_judged_once(spark, sf_dir):
    facts = msg.message_facts(msg.distinct_messages(spark.read.parquet(f"{sf_dir}/feed_messages.parquet")))
    shapes = msg.judged_shapes(facts)
    assert shapes.count() == shapes.select("shape").distinct().count() < facts.count() / 10


def test_a_message_without_seq_gets_a_verdict(spark):
    payload = '{"ExceptionCategory":"C","Surprise":1}'
    df = spark.createDataFrame([(None, payload)], "seq long, payload string")
    assert [r.verdict for r in msg.checked_messages(spark, df, new_output_dir(spark, "verdicts")).collect()] \
        == ["undeclared_field"]


def test_strict_schema_filter_quarantines(spark, sf_dir):
    out = msg.strict_schema_filter(spark, sf_dir)
    counts = {r.verdict: r["count"] for r in out.groupBy("verdict").count().collect()}
    assert counts.get("ok", 0) > 0 and sum(counts.values()) == out.select("seq").distinct().count()
    assert out.where(F.col("verdict").isNull()).count() == 0


def test_only_one_whole_object_counts_as_json(spark):
    from leiledger.sources.messages import is_json_object
    texts = {'{"a": 1}': True, '{"a": 1}\n': True, ' {"a": {}} ': True, "{}": True, '{"a": 1} {"b": 2}': False,
             '{"a": 1} }': False, '{"a": 1}, {"b": 2}': False, '{"a": 1}, null': False, "[{}]": False, '{"a": 1': False, "": False}
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "payload string")
    got = {r.payload: r.ok for r in df.select("payload", is_json_object("payload").alias("ok")).collect()}
    assert got == {**texts, None: False}
