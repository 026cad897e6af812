"""Who is each company's reported parent, or why is there none?

For every entity whose current version is not RETIRED, and for each of the
two consolidation levels (direct, ultimate): the parents named by its live
consolidation relationships, with their current legal names, or else the
reason of its current reporting exception for that level.  "Current" is the
latest version in arrival order among the distinct valid versions; a
relationship series is live when its latest version has no deletion and is
not RETIRED; an exception slot is filled when its last record is not a
deletion.

Every "latest" is a ``max_by`` aggregate per key (map-side combined), and
the joins are equi-joins on LEIs: the one on the parent LEI meets the hot
parents, which adaptive execution splits as a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions import ids, mapping
from leiledger.plans.change_views import REPEX_FIELDS, RR_FIELDS, first_versions
from leiledger.plans.sql_parts import ARRIVALS, FIRSTS
from leiledger.schemas import CONSOLIDATION_TYPES, EXCEPTION_CATEGORIES


def current_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    ents = first_versions(spark, data_dir, "lei", ["LEI", "Entity.LegalName", "Registration.RegistrationStatus"])
    latest = F.max_by(F.struct(F.col("Entity.LegalName").alias("name"),
                               F.col("Registration.RegistrationStatus").alias("status")), "arrival")
    return ents.groupBy("LEI").agg(latest.alias("v")).select(
        F.col("LEI").alias("lei"), "v.name", "v.status")


def live_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    rels = first_versions(spark, data_dir, "rr", RR_FIELDS).where(
        F.col("Relationship.RelationshipType").isin(*CONSOLIDATION_TYPES))
    head = F.max_by(F.struct(
        (F.col("deleted_at").isNull() & (F.col("Registration.RegistrationStatus") != "RETIRED")).alias("live"),
        mapping.parent_category().alias("category"),
        F.col("Relationship.StartNode.NodeID").alias("lei"),
        F.col("Relationship.EndNode.NodeID").alias("parent_lei")), "arrival")
    heads = rels.groupBy(ids.relationship_series_key().alias("series_key")).agg(head.alias("h"))
    return heads.where("h.live").select("h.lei", "h.category", "h.parent_lei")


def current_exception_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    rx = first_versions(spark, data_dir, "repex", REPEX_FIELDS)
    last = F.max_by(F.struct(F.col("deleted_at").isNotNull().alias("deleted"),
                             F.col("ExceptionReason").alias("reason")), "arrival")
    slots = rx.groupBy(F.col("LEI").alias("lei"), F.col("ExceptionCategory").alias("category")).agg(last.alias("x"))
    return slots.where(~F.col("x.deleted")).select("lei", "category", F.col("x.reason").alias("exception_reason"))


def reported_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live entity, level and reported parent (or exception reason, or neither)."""
    ents = current_entities(spark, data_dir)
    live = ents.where(F.col("status") != "RETIRED").select(
        "lei", "name", F.explode(F.array(*[F.lit(c) for c in EXCEPTION_CATEGORIES])).alias("category"))
    names = ents.select(F.col("lei").alias("parent_lei"), F.col("name").alias("parent_name"))
    parents = live_parents(spark, data_dir).join(names, "parent_lei", "left")
    reasons = current_exception_reasons(spark, data_dir)
    out = live.join(parents, ["lei", "category"], "left").join(reasons, ["lei", "category"], "left")
    return out.select("lei", "name", "category", "parent_lei", "parent_name",
                      F.when(F.col("parent_lei").isNull(), F.col("exception_reason")).alias("exception_reason"))


def _cats() -> str:
    return ", ".join(f"('{c}')" for c in EXCEPTION_CATEGORIES)


def _rel_case() -> str:
    whens = " ".join(f"WHEN '{r}' THEN '{c}'" for r, c in CONSOLIDATION_TYPES.items())
    return f"CASE rel_type {whens} END"


REPORTED_PARENTS_SQL = f"""
WITH {ARRIVALS}, {FIRSTS.format(src='arrivals')},
ent AS (SELECT lei, last_name AS name, last_status AS status FROM (
          SELECT lei, arg_max(status, (published_at, feed_rank, kind_rank, file_id, position)) AS last_status,
                 arg_max(version_key, (published_at, feed_rank, kind_rank, file_id, position)) AS last_key
          FROM firsts WHERE feed = 'lei' GROUP BY lei) k
        JOIN (SELECT LEI || '_' || Registration.LastUpdateDate AS last_key, any_value(Entity.LegalName) AS last_name
              FROM (SELECT r.*, row_number() OVER (PARTITION BY r.LEI || '_' || r.Registration.LastUpdateDate
                      ORDER BY f.published_at, CASE f.file_kind WHEN 'full' THEN 0 WHEN 'IntraDay' THEN 1
                      WHEN 'LastDay' THEN 2 WHEN 'LastWeek' THEN 3 ELSE 4 END, r.file_id, r.position) AS rn
                    FROM lei_records r JOIN register_files f USING (file_id)) WHERE rn = 1
              GROUP BY 1) n USING (last_key)),
heads AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_key
          ORDER BY published_at DESC, feed_rank DESC, kind_rank DESC, file_id DESC, position DESC) AS k
          FROM firsts WHERE feed = 'rr' AND {_rel_case()} IS NOT NULL) WHERE k = 1),
par AS (SELECT lei, {_rel_case()} AS category, parent AS parent_lei FROM heads
        WHERE deleted_at IS NULL AND status <> 'RETIRED'),
slot AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lei, category
          ORDER BY published_at DESC, feed_rank DESC, kind_rank DESC, file_id DESC, position DESC) AS k
          FROM firsts WHERE feed = 'repex') WHERE k = 1 AND deleted_at IS NULL),
cats(category) AS (VALUES {_cats()})
SELECT e.lei, e.name, c.category, p.parent_lei, pn.name AS parent_name,
       CASE WHEN p.parent_lei IS NULL THEN s.reason END AS exception_reason
FROM ent e CROSS JOIN cats c
LEFT JOIN par p ON p.lei = e.lei AND p.category = c.category
LEFT JOIN ent pn ON pn.lei = p.parent_lei
LEFT JOIN slot s ON s.lei = e.lei AND s.category = c.category
WHERE e.status <> 'RETIRED'
"""
