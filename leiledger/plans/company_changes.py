"""What changed in each new version of a company record, field by field."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from leiledger.operators.running import running
from leiledger.plans.change_views import BASE_SQL, first_versions
from leiledger.plans.sql_parts import ORDER

PARTS = ["Entity", "Registration"]
#: Changes with every version, so it says nothing.
LEFT_OUT = "Registration.LastUpdateDate"


def fields_of(schema: StructType, prefix: str = "") -> Iterator[tuple[str, bool]]:
    """(dotted path, is a list) of every field outside lists; a list is one field."""
    for f in schema.fields:
        if isinstance(f.dataType, StructType):
            yield from fields_of(f.dataType, f"{prefix}{f.name}.")
        else:
            yield f"{prefix}{f.name}", isinstance(f.dataType, ArrayType)


def changed_fields(pairs: DataFrame, parts: list[str], before: str, keep: list[str]) -> DataFrame:
    """One row per field that differs between ``parts`` and the struct of the same parts in ``before``.

    Null equals only null, and a null structure counts as one whose fields are all null.
    Lists have no values in the result.
    """
    schema = StructType([pairs.schema[p] for p in parts])
    none = F.lit(None).cast("string")
    changes = []
    for path, is_list in fields_of(schema):
        if path != LEFT_OUT:
            old, new = F.col(f"{before}.{path}"), F.col(path)
            row = F.struct(F.lit(path).alias("field"), (none if is_list else old).alias("old_value"),
                           (none if is_list else new).alias("new_value"))
            changes.append(F.when(~old.eqNullSafe(new), row))
    return pairs.select(*keep, F.inline(F.array_compact(F.array(*changes))))


def company_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each changed field of each company version with its value in the version that arrived just before."""
    versions = first_versions(spark, data_dir, "lei", ["LEI", *PARTS]).select("LEI", "version_key", "arrival", *PARTS)
    versions = running(versions, "LEI", {"previous": F.struct("version_key", *PARTS)}).where("n > 1")
    pairs = versions.select("version_key", F.col("LEI").alias("lei"), F.col("previous.value").alias("previous"), *PARTS) \
        .withColumn("previous_key", F.col("previous.version_key"))
    return changed_fields(pairs, PARTS, "previous", ["version_key", "lei", "previous_key"]).select(
        "version_key", "field", "lei", "previous_key", "old_value", "new_value")


COMPANY_CHANGES_SQL = f"""{BASE_SQL},
v AS (SELECT version_key, lei, file_id, position, lag(version_key) OVER (PARTITION BY lei ORDER BY {ORDER}) AS previous_key
      FROM firsts WHERE feed = 'lei'),
bodies AS (SELECT DISTINCT v.version_key, to_json({{'Entity': r.Entity, 'Registration': r.Registration}}) AS body
           FROM v JOIN lei_records r USING (file_id, position)),
leaves AS (SELECT version_key, substr(t.fullkey, 3) AS field, t.type = 'ARRAY' AS is_list,
                  CASE t.type WHEN 'ARRAY' THEN t.value::VARCHAR ELSE t.atom ->> '$' END AS value
           FROM bodies, json_tree(body) t
           WHERE t.type IN ('VARCHAR', 'ARRAY') AND t.fullkey NOT LIKE '%[%'
             AND t.fullkey <> '$.Registration.LastUpdateDate'),
now AS (SELECT v.version_key, l.field, l.is_list, l.value FROM v JOIN leaves l USING (version_key)
        WHERE previous_key IS NOT NULL),
old AS (SELECT v.version_key, l.field, l.is_list, l.value FROM v JOIN leaves l ON l.version_key = v.previous_key),
diff AS (SELECT version_key, field, coalesce(now.is_list, old.is_list) AS is_list, old.value AS old_value,
                now.value AS new_value
         FROM now FULL JOIN old USING (version_key, field) WHERE old.value IS DISTINCT FROM now.value)
SELECT version_key, field, lei, previous_key, CASE WHEN NOT is_list THEN old_value END AS old_value,
       CASE WHEN NOT is_list THEN new_value END AS new_value
FROM diff JOIN v USING (version_key)
"""
