"""Change detection over the versions as they first arrived.

Each view takes the distinct valid versions at their first arrival over all
landed files and looks at a series in arrival order: which versions replace a
head, which retirements or deletions void it, and which exceptions change
reason or reference.  A series (an entity, a relationship triple or an exception
slot) may hold any share of the rows: long ones are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions import dates, ids
from leiledger.operators.running import running
from leiledger.plans.ingest import keyed_records, new_versions
from leiledger.plans.sql_parts import ARRIVALS, FIRSTS, ORDER


def pruned(paths: list[str]) -> list[Column]:
    """Columns holding only the given dotted paths, nested structs rebuilt with just those leaves.

    Selecting them before a first-copy aggregate keeps the shuffled rows to
    the fields a view reads instead of whole records.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})

    def build(prefix: str, node: dict) -> Column:
        if not node:
            return F.col(prefix)
        return F.struct(*[build(f"{prefix}.{k}", v).alias(k) for k, v in node.items()])

    return [build(k, v).alias(k) for k, v in tree.items()]


KEPT = ["feed", "dedup_key", "version_key", "deleted_at", "arrival", "quarantine_rule", "file_id", "position"]

RR_FIELDS = ["Relationship.StartNode.NodeID", "Relationship.EndNode.NodeID", "Relationship.RelationshipType",
             "Registration.RegistrationStatus", "Registration.LastUpdateDate"]
LEI_FIELDS = ["LEI", "Registration.RegistrationStatus", "Registration.LastUpdateDate"]
REPEX_FIELDS = ["LEI", "ExceptionCategory", "ExceptionReason", "ExceptionReference"]


def first_versions(spark: SparkSession, data_dir: str, feed: str, fields: list[str] | None = None) -> DataFrame:
    """Distinct valid versions of ``feed`` at their first arrival over all files.

    With ``fields`` (dotted paths), only those fields are carried.
    """
    keyed = keyed_records(spark, data_dir, feed)
    if fields:
        keyed = keyed.select(*KEPT, *pruned(fields))
    return new_versions(keyed, None)


BASE_SQL = f"WITH {ARRIVALS}, {FIRSTS.format(src='arrivals')}"


def entity_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity versions that replace an earlier version of the same LEI (arrival order decides)."""
    df = first_versions(spark, data_dir, "lei", LEI_FIELDS).select(
        "LEI", "arrival", "version_key", F.col("Registration.RegistrationStatus").alias("status"))
    df = running(df, "LEI", {"previous": F.struct("version_key", "status")})
    return df.where((F.col("n") > 1) & (F.col("status") != "RETIRED")).select(
        "version_key", F.col("LEI").alias("lei"), F.col("previous.value.version_key").alias("previous_key"),
        F.col("previous.value.status").alias("previous_status"))


ENTITY_REPLACE_SQL = f"""{BASE_SQL},
s AS (SELECT *, lag(version_key) OVER w AS previous_key, lag(status) OVER w AS previous_status,
             row_number() OVER w AS n
      FROM firsts WHERE feed = 'lei' WINDOW w AS (PARTITION BY lei ORDER BY {ORDER}))
SELECT version_key, lei, previous_key, previous_status FROM s WHERE n > 1 AND status <> 'RETIRED'
"""


def entity_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    """RETIRED versions of a known LEI, with the length of the run of retirements they end."""
    df = first_versions(spark, data_dir, "lei", LEI_FIELDS).select(
        "LEI", "arrival", "version_key", F.col("Registration.RegistrationStatus").alias("status"),
        F.col("Registration.LastUpdateDate").alias("last_update"))
    retired = F.col("status") == "RETIRED"
    df = running(df, "LEI", {"live": F.when(~retired, F.lit(True))})
    return df.where(retired & (F.col("n") > 1)).select(
        "version_key", F.col("LEI").alias("lei"), dates.first10("last_update").alias("void_date"),
        (F.col("n") - F.coalesce("live.n", F.lit(0))).cast("int").alias("consecutive"))


ENTITY_RETIRE_SQL = f"""{BASE_SQL},
s AS (SELECT *, row_number() OVER (PARTITION BY lei ORDER BY {ORDER}) AS n
      FROM firsts WHERE feed = 'lei'),
t AS (SELECT *, max(CASE WHEN status <> 'RETIRED' THEN n END)
               OVER (PARTITION BY lei ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_live
      FROM s)
SELECT version_key, lei, substr(last_update, 1, 10) AS void_date,
       CAST(n - coalesce(last_live, 0) AS INTEGER) AS consecutive
FROM t WHERE status = 'RETIRED' AND n > 1
"""


def _relationship_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    df = first_versions(spark, data_dir, "rr", RR_FIELDS).select(
        "arrival", "version_key", "dedup_key", "deleted_at",
        ids.relationship_series_key().alias("series_key"),
        F.col("Registration.RegistrationStatus").alias("status"),
        F.col("Registration.LastUpdateDate").alias("last_update"))
    return running(df, "series_key", {"previous": F.col("version_key")}) \
        .withColumn("previous_key", F.col("previous.value"))


_RR_STEPS_SQL = f"""{BASE_SQL},
s AS (SELECT *, lag(version_key) OVER w AS previous_key, row_number() OVER w AS n
      FROM firsts WHERE feed = 'rr' WINDOW w AS (PARTITION BY series_key ORDER BY {ORDER}))
"""


def relationship_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship versions that replace the head of their series."""
    df = _relationship_steps(spark, data_dir)
    return df.where((F.col("n") > 1) & F.col("deleted_at").isNull() & (F.col("status") != "RETIRED")) \
        .select("dedup_key", "series_key", "previous_key")


RELATIONSHIP_REPLACE_SQL = _RR_STEPS_SQL + """
SELECT dedup_key, series_key, previous_key FROM s
WHERE n > 1 AND deleted_at IS NULL AND status <> 'RETIRED'
"""


def relationship_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletions that void the head of their relationship series, dated by DeletedAt."""
    df = _relationship_steps(spark, data_dir)
    return df.where((F.col("n") > 1) & F.col("deleted_at").isNotNull()) \
        .select("dedup_key", "series_key", dates.first10("deleted_at").alias("void_date"))


RELATIONSHIP_DELETE_SQL = _RR_STEPS_SQL + """
SELECT dedup_key, series_key, substr(deleted_at, 1, 10) AS void_date FROM s
WHERE n > 1 AND deleted_at IS NOT NULL
"""


def relationship_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    """RETIRED relationship versions (without deletion) that void their series head."""
    df = _relationship_steps(spark, data_dir)
    return df.where((F.col("n") > 1) & F.col("deleted_at").isNull() & (F.col("status") == "RETIRED")) \
        .select("dedup_key", "series_key", dates.first10("last_update").alias("void_date"))


RELATIONSHIP_RETIRE_SQL = _RR_STEPS_SQL + """
SELECT dedup_key, series_key, substr(last_update, 1, 10) AS void_date FROM s
WHERE n > 1 AND deleted_at IS NULL AND status = 'RETIRED'
"""


def _exception_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    df = first_versions(spark, data_dir, "repex", REPEX_FIELDS).select(
        "arrival", "version_key", "deleted_at", "LEI",
        F.col("ExceptionCategory").alias("category"), F.col("ExceptionReason").alias("reason"),
        F.col("ExceptionReference").alias("reference"),
        ids.exception_slot().alias("slot_key"), ids.exception_party_series().alias("series_key"))
    return running(df, "slot_key", {"old": F.struct("reason", "reference")}) \
        .withColumn("old_reason", F.col("old.value.reason")).withColumn("old_reference", F.col("old.value.reference"))


_REPEX_STEPS_SQL = f"""{BASE_SQL},
s AS (SELECT *, lei || '_' || category AS slot_key, lag(reason) OVER w AS old_reason,
             lag(reference) OVER w AS old_reference, row_number() OVER w AS n
      FROM firsts WHERE feed = 'repex'
      WINDOW w AS (PARTITION BY lei || '_' || category ORDER BY {ORDER}))
"""


def exception_reason_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exceptions whose slot's previous record had another reason."""
    df = _exception_steps(spark, data_dir)
    return df.where((F.col("n") > 1) & F.col("deleted_at").isNull() & (F.col("old_reason") != F.col("reason"))) \
        .select("version_key", "slot_key", "old_reason", F.col("reason").alias("new_reason"))


EXCEPTION_REASON_CHANGE_SQL = _REPEX_STEPS_SQL + """
SELECT version_key, slot_key, old_reason, reason AS new_reason FROM s
WHERE n > 1 AND deleted_at IS NULL AND old_reason <> reason
"""


def exception_reference_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-reason exceptions whose slot held a non-empty reference that now differs or is gone."""
    df = _exception_steps(spark, data_dir)
    cond = ((F.col("n") > 1) & F.col("deleted_at").isNull() & (F.col("old_reason") == F.col("reason"))
            & F.col("old_reference").isNotNull() & (F.col("old_reference") != "")
            & ~F.col("old_reference").eqNullSafe(F.col("reference")))
    return df.where(cond).select("version_key", "slot_key", "old_reference",
                                 F.col("reference").alias("new_reference"))


EXCEPTION_REFERENCE_CHANGE_SQL = _REPEX_STEPS_SQL + """
SELECT version_key, slot_key, old_reference, reference AS new_reference FROM s
WHERE n > 1 AND deleted_at IS NULL AND old_reason = reason AND old_reference IS NOT NULL
  AND old_reference <> '' AND old_reference IS DISTINCT FROM reference
"""


def exception_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception deletions whose (LEI, category, reason) had an earlier live record."""
    df = first_versions(spark, data_dir, "repex", REPEX_FIELDS).select(
        "arrival", "version_key", "deleted_at", ids.exception_party_series().alias("series_key"))
    return running(df, "series_key", {"live": F.when(F.col("deleted_at").isNull(), F.lit(True))}) \
        .where(F.col("deleted_at").isNotNull() & F.col("live").isNotNull()) \
        .select("version_key", "series_key", dates.first10("deleted_at").alias("void_date"))


EXCEPTION_DELETE_SQL = f"""{BASE_SQL},
s AS (SELECT *, series_key || '_entity' AS party_series,
             count(CASE WHEN deleted_at IS NULL THEN 1 END) OVER (
               PARTITION BY series_key ORDER BY {ORDER}
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_live
      FROM firsts WHERE feed = 'repex')
SELECT version_key, party_series AS series_key, substr(deleted_at, 1, 10) AS void_date
FROM s WHERE deleted_at IS NOT NULL AND earlier_live > 0
"""


def late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity versions arriving after a version of the same LEI with a later timestamp.

    ``newest_key`` is the earlier arrival with the latest instant (ties: the earliest arrival).
    """
    df = first_versions(spark, data_dir, "lei", LEI_FIELDS).select(
        "LEI", "arrival", "version_key", dates.instant("Registration.LastUpdateDate").alias("ts"))
    age = F.when(F.col("ts").isNotNull(), F.struct((-F.unix_micros("ts")).alias("age"), "arrival", "version_key"))
    df = running(df, "LEI", {}, least={"newest": age})
    return df.where(-F.unix_micros("ts") > F.col("newest.age")).select(
        "version_key", F.col("LEI").alias("lei"), F.col("newest.version_key").alias("newest_key"))


def parent_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live children and live series per parent, from the current head of each relationship series.

    Heads come from an aggregate per series (``max_by`` on arrival), and the
    per-parent counts from a second aggregate; both combine map-side, so a
    parent holding a large share of all relationships never sits in one task.
    """
    df = first_versions(spark, data_dir, "rr", RR_FIELDS).select(
        "arrival", ids.relationship_series_key().alias("series_key"),
        F.col("Relationship.StartNode.NodeID").alias("child"),
        F.col("Relationship.EndNode.NodeID").alias("parent_lei"),
        (F.col("deleted_at").isNull() & (F.col("Registration.RegistrationStatus") != "RETIRED")).alias("live"))
    heads = df.groupBy("series_key").agg(F.max_by(F.struct("child", "parent_lei", "live"), "arrival").alias("h"))
    live = heads.where(F.col("h.live")).select("series_key", "h.child", "h.parent_lei")
    return live.groupBy("parent_lei").agg(F.countDistinct("child").alias("children"),
                                          F.count(F.lit(1)).alias("series"))


PARENT_CHILD_COUNTS_SQL = f"""{BASE_SQL},
heads AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_key
                         ORDER BY published_at DESC, feed_rank DESC, kind_rank DESC, file_id DESC,
                                  position DESC) AS k FROM firsts WHERE feed = 'rr') WHERE k = 1)
SELECT parent AS parent_lei, count(DISTINCT lei) AS children, count(*) AS series
FROM heads WHERE deleted_at IS NULL AND status <> 'RETIRED' GROUP BY parent
"""
