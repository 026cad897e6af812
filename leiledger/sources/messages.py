"""The mixed record stream: tell record kinds apart, decode payloads, check them against the shapes.

Each message carries one JSON record of any kind.  Kinds are told and records
decoded by Column expressions inside the scan's stage.  The check against the
declared record shapes looks at each different payload shape once: a feed has
millions of messages but few shapes, so the shapes make a small table whose
verdicts are joined back to the messages.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leiledger.schemas import (ENTITY_DDL, EXCEPTION_DDL, MIXED_RECORD_DDL, RELATIONSHIP_DDL,
                               REQUIRED_FIELDS, ddl_schema)
from leiledger.session import new_output_dir
from leiledger.sources.tables import read_table

# The key that tells a record's kind, in the order in which they are looked for.
KIND_KEYS = {"Entity": "lei", "Relationship": "rr", "ExceptionCategory": "repex"}


@cache
def kind_shapes() -> dict[str, T.StructType]:
    """The declared record shape of each kind as it travels on the stream."""
    return {"lei": ddl_schema(ENTITY_DDL), "rr": ddl_schema(RELATIONSHIP_DDL),
            "repex": ddl_schema(EXCEPTION_DDL)}


@cache
def mixed_shape() -> T.StructType:
    """The union of the three shapes, used to decode any message."""
    return ddl_schema(MIXED_RECORD_DDL)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _listed(text: Column) -> Column:
    """The text parsed as the only element of a list; null when that is no valid JSON.

    In a list, anything that follows a complete value makes the text invalid
    or a second element, which :func:`_alone` tells.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _alone(listed: Column) -> Column:
    return F.try_variant_get(listed, "$[1]", "variant").isNull()


def json_value_kind(text: Column) -> Column:
    """``OBJECT`` or ``ARRAY`` for a text that is one such JSON value, ``OTHER`` for anything else."""
    parsed = _listed(text)
    first = F.regexp_extract(text, r"^[ \t\r\n]*([\[{])", 1)
    return F.when(first.isin("{", "[") & parsed.isNotNull() & _alone(parsed),
                  F.when(first == "{", "OBJECT").otherwise("ARRAY")).otherwise("OTHER")


def is_json_object(payload="payload") -> Column:
    """True when the text is one complete JSON object, white space around it aside."""
    return json_value_kind(_c(payload)) == "OBJECT"


def _holds(listed: Column, key: str) -> Column:
    """The only element has the key with a non-null value (JSON null counts as absent)."""
    value = F.try_variant_get(listed, f"$[0].{key}", "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def _kind_of(listed: Column) -> Column:
    """The record kind of the only element, by the first of the telling keys it holds."""
    return F.coalesce(*[F.when(_holds(listed, key), kind) for key, kind in KIND_KEYS.items()])


def record_kind(payload="payload") -> Column:
    """'lei' (has Entity), else 'rr' (has Relationship), else 'repex' (has ExceptionCategory), else null."""
    p = _c(payload)
    return F.when(is_json_object(p), _kind_of(_listed(p)))


def has_undeclared_key(value, shape: T.DataType) -> bool:
    """Whether a decoded JSON value has an object key, at any depth, outside the declared ``shape``."""
    todo = [(value, shape)]
    while todo:
        value, shape = todo.pop()
        if isinstance(value, list):
            inner = shape.elementType if isinstance(shape, T.ArrayType) else shape
            todo.extend((item, inner) for item in value)
        elif isinstance(value, dict):
            declared = {f.name: f.dataType for f in shape.fields} if isinstance(shape, T.StructType) else {}
            if not declared.keys() >= value.keys():
                return True
            todo.extend((item, declared[key]) for key, item in value.items())
    return False


def _missing_required(parsed: Column, kind: Column) -> Column:
    """True when a required field of the record's kind is absent, null or empty text."""
    out = F.lit(False)
    for feed, paths in REQUIRED_FIELDS.items():
        values = [F.try_variant_get(parsed, f"$[0].{path}", "string") for path in paths]
        out = F.when(kind == feed, reduce(lambda a, b: a | b, [F.coalesce(v, F.lit("")) == "" for v in values])) \
            .otherwise(out)
    return out


def message_facts(messages: DataFrame) -> DataFrame:
    """What one parse of each message tells: ``seq, payload, is_object, kind, shape, incomplete``.

    ``shape`` names the payload's nested keys and value types; messages with
    the same shape have the same keys at the same places.  A list of mixed
    values hides its keys from that name, so such a message has a shape of its
    own.  ``incomplete`` tells that a required field is missing.
    """
    parsed = F.col("parsed")
    shape = F.schema_of_variant(parsed)
    facts = messages.select("seq", "payload", _listed(F.col("payload")).alias("parsed")) \
        .select("seq", "payload", "parsed", shape.alias("shape"), _alone(parsed).alias("alone"))
    is_object = F.coalesce(F.col("alone") & F.col("shape").startswith("ARRAY<OBJECT<"), F.lit(False))
    kind = F.when(is_object, _kind_of(parsed))
    facts = facts.select("seq", "payload", "parsed", "shape", is_object.alias("is_object"), kind.alias("kind"))
    own = F.concat_ws(" ", F.lit("message"), F.col("seq"))
    return facts.select("seq", "payload", "is_object", "kind",
                        F.when(F.col("shape").contains("VARIANT"), own).otherwise(F.col("shape")).alias("shape"),
                        _missing_required(parsed, F.col("kind")).alias("incomplete"))


def judged_shapes(facts: DataFrame) -> DataFrame:
    """Each different shape of the messages of a known kind, and whether it has an undeclared key.

    One message stands for all of its shape, so the walk through the declared
    record shape runs once per shape and not once per message.
    """
    def judge(batches):
        import json

        import pandas as pd
        for batch in batches:
            bad = [has_undeclared_key(json.loads(text), declared[kind])
                   for kind, text in zip(batch["kind"], batch["payload"])]
            yield pd.DataFrame({"shape": batch["shape"], "undeclared": pd.Series(bad, dtype=bool)})

    declared = kind_shapes()
    known = facts.where(F.col("kind").isNotNull())
    chosen = known.groupBy("shape").agg(F.min("seq").alias("chosen")).select("chosen")
    samples = known.join(chosen, F.col("seq").eqNullSafe(F.col("chosen")), "left_semi")
    return samples.select("kind", "shape", "payload").mapInPandas(judge, "shape string, undeclared boolean")


def checked_messages(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Messages (one per ``seq``) with the first failing check as ``verdict``, or 'ok'.

    What the parse tells and the judged shapes are written below ``root`` and
    read again, so a message is parsed once, and Spark knows the size of the
    shapes table when it decides whether to broadcast it.
    """
    message_facts(messages).write.parquet(f"{root}/facts")
    facts = spark.read.parquet(f"{root}/facts")
    judged_shapes(facts).write.parquet(f"{root}/shapes")
    verdict = (F.when(~F.col("is_object"), "unparsable")
               .when(F.col("kind").isNull(), "unknown_kind")
               .when(F.col("undeclared"), "undeclared_field")
               .when(F.col("incomplete"), "missing_required")
               .otherwise("ok"))
    return facts.join(spark.read.parquet(f"{root}/shapes"), "shape", "left") \
        .select("seq", "payload", verdict.alias("verdict"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies are identical, so any copy will do."""
    return messages.dropDuplicates(["seq"])


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every distinct message: lei, rr, repex or null."""
    msgs = distinct_messages(read_table(spark, data_dir, "feed_messages"))
    return msgs.select("seq", record_kind().alias("kind"))


# Over a column ``obj``: the payload when it is valid JSON, else null (DuckDB evaluates
# every CASE branch, so malformed text must never reach the JSON functions).
_KIND_SQL = """
CASE WHEN coalesce(json_type(obj), '') <> 'OBJECT' THEN NULL
     WHEN coalesce(json_type(obj, '$.Entity') <> 'NULL', false) THEN 'lei'
     WHEN coalesce(json_type(obj, '$.Relationship') <> 'NULL', false) THEN 'rr'
     WHEN coalesce(json_type(obj, '$.ExceptionCategory') <> 'NULL', false) THEN 'repex' END
"""

_OBJ_SQL = "CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS obj"

CLASSIFY_RECORDS_SQL = f"""
SELECT DISTINCT seq, {_KIND_SQL} AS kind FROM (SELECT seq, {_OBJ_SQL} FROM feed_messages)
"""


def decode_records(messages: DataFrame) -> DataFrame:
    """Messages that are JSON objects, with ``kind`` and the record decoded to the mixed shape."""
    objs = messages.where(is_json_object())
    return objs.select("*", _kind_of(_listed(F.col("payload"))).alias("kind"),
                       F.from_json("payload", mixed_shape()).alias("record"))


def undecoded(messages: DataFrame) -> DataFrame:
    """Messages that carry no record, with the reason: ``unparsable`` or ``unknown_kind``."""
    reason = F.when(~is_json_object(), "unparsable").when(record_kind().isNull(), "unknown_kind")
    return messages.select("seq", "payload", reason.alias("reason")).where(F.col("reason").isNotNull())


def json_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records of the stream: kind, LEI (child LEI for relationships) and update date.

    Messages that are not JSON objects are written, with their seq, to a
    quarantine table below the shared folder.
    """
    msgs = distinct_messages(read_table(spark, data_dir, "feed_messages"))
    (msgs.where(~is_json_object()).select("seq", "payload", F.lit("unparsable").alias("reason"))
     .write.parquet(f"{new_output_dir(spark, 'json_record_scan')}/quarantine"))
    rec = F.col("record")
    kind = F.col("kind")
    return decode_records(msgs).select(
        "seq", "kind",
        F.when(kind.isin("lei", "repex"), rec.getField("LEI"))
        .when(kind == "rr", rec.getField("Relationship").getField("StartNode").getField("NodeID"))
        .alias("lei"),
        F.when(kind.isin("lei", "rr"), rec.getField("Registration").getField("LastUpdateDate"))
        .when(kind == "repex", rec.getField("ContentDate")).alias("update_date"))


JSON_RECORD_SCAN_SQL = f"""
WITH m AS (SELECT DISTINCT seq, {_OBJ_SQL} FROM feed_messages),
k AS (SELECT seq, obj, {_KIND_SQL} AS kind FROM m WHERE coalesce(json_type(obj), '') = 'OBJECT')
SELECT seq, kind,
       CASE WHEN kind IN ('lei', 'repex') THEN json_extract_string(obj, '$.LEI')
            WHEN kind = 'rr' THEN json_extract_string(obj, '$.Relationship.StartNode.NodeID')
       END AS lei,
       CASE WHEN kind IN ('lei', 'rr') THEN json_extract_string(obj, '$.Registration.LastUpdateDate')
            WHEN kind = 'repex' THEN json_extract_string(obj, '$.ContentDate') END AS update_date
FROM k
"""


def strict_schema_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per distinct message; every message that is not 'ok' goes to a quarantine table."""
    msgs = distinct_messages(read_table(spark, data_dir, "feed_messages"))
    root = new_output_dir(spark, "strict_schema_filter")
    checked = checked_messages(spark, msgs, root)
    checked.where(F.col("verdict") != "ok").write.parquet(f"{root}/quarantine")
    return checked.select("seq", "verdict")
