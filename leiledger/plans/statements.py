"""Record versions mapped to statements: entities, relationship edges and exception pairs.

Each view keeps one row per distinct record version (the first copy in arrival
order where copies can differ) and returns the mapped statement fields as flat
columns.  First copies are chosen with an aggregate (``min_by`` on the arrival
struct), which combines map-side, so a version repeated in many delta files
shrinks before it is shuffled.  The ``*_SQL`` constants state the same results
over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions import dates, ids, mapping
from leiledger.operators.dedup import first_copies
from leiledger.operators.validate import quarantine_rule
from leiledger.plans.change_views import pruned
from leiledger.plans.record_views import jurisdiction_name, sid_sql
from leiledger.plans.sql_parts import rule_sql
from leiledger.schemas import (EXCEPTION_CATEGORIES, OOC, PERSON_FAMILIES, REASON_FAMILY)
from leiledger.session import new_output_dir
from leiledger.sources.tables import feed_records, read_table


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def reason_family(reason="ExceptionReason") -> Column:
    """The family a reason code folds into; null for a code outside the ten."""
    col = F.col(reason) if isinstance(reason, str) else reason
    return F.try_element_at(_literal_map(REASON_FAMILY), col)


def party_type(family: Column) -> Column:
    return F.when(family.isin(*PERSON_FAMILIES), F.lit("unknownPerson")) \
        .when(family.isNotNull(), F.lit("unknownEntity"))


def party_statement_type(family: Column) -> Column:
    """Statement type of an exception's placeholder party, which its ID hashes too."""
    return F.when(family.isin(*PERSON_FAMILIES), F.lit("personStatement")).otherwise(F.lit("entityStatement"))


ENTITY_FIELDS = ["LEI", "Entity.LegalName", "Entity.LegalJurisdiction", "Entity.EntityCreationDate",
                 "Entity.RegistrationAuthority.RegistrationAuthorityID",
                 "Entity.RegistrationAuthority.RegistrationAuthorityEntityID", "Registration.LastUpdateDate"]
RELATIONSHIP_FIELDS = ["Relationship.StartNode.NodeID", "Relationship.EndNode.NodeID",
                       "Relationship.RelationshipType", "Relationship.RelationshipPeriods",
                       "Registration.LastUpdateDate", "Registration.ValidationSources"]


def _valid_first(spark: SparkSession, data_dir: str, feed: str, key: Column, fields: list[str]) -> DataFrame:
    """First copy in arrival order of each valid version, carrying only ``fields``."""
    recs = feed_records(spark, data_dir, feed)
    recs = recs.where(quarantine_rule(feed).isNull()).select(
        key.alias("version_key"), "arrival", *pruned(fields)).where(F.col("version_key").isNotNull())
    return first_copies(recs, ["version_key"])


def entity_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered-entity statement fields of each valid entity version."""
    firsts = _valid_first(spark, data_dir, "lei", ids.entity_version_key(), ENTITY_FIELDS)
    ra = F.col("Entity.RegistrationAuthority")
    df = firsts.select(
        ids.statement_id("version_key", "entityStatement").alias("statement_id"),
        "version_key",
        dates.first10("Registration.LastUpdateDate").alias("statement_date"),
        F.col("Entity.LegalName").alias("name"),
        F.col("Entity.LegalJurisdiction").alias("jurisdiction_code"),
        F.col("Entity.EntityCreationDate").alias("founding_date"),
        F.when(mapping.has_registry_id("Entity"), ra.getField("RegistrationAuthorityEntityID"))
        .alias("registry_id"))
    named = jurisdiction_name(df, read_table(spark, data_dir, "jurisdictions"), "jurisdiction_code")
    return named.select("statement_id", "version_key", "statement_date", "name", "jurisdiction_code",
                        "jurisdiction_name", "founding_date", "registry_id")


_FIRST_LEI_SQL = f"""
WITH f AS (SELECT file_id, published_at, file_kind FROM register_files),
l AS (
  SELECT r.*, f.published_at,
         CASE f.file_kind WHEN 'full' THEN 0 WHEN 'IntraDay' THEN 1 WHEN 'LastDay' THEN 2
              WHEN 'LastWeek' THEN 3 ELSE 4 END AS kind_rank,
         r.LEI || '_' || r.Registration.LastUpdateDate AS version_key
  FROM lei_records r JOIN f USING (file_id)),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY version_key
                                 ORDER BY published_at, kind_rank, file_id, position) AS rn
    FROM l WHERE ({rule_sql('lei')}) IS NULL AND version_key IS NOT NULL)
  WHERE rn = 1)
"""

ENTITY_STATEMENTS_SQL = _FIRST_LEI_SQL + f"""
SELECT {sid_sql("version_key || '-entityStatement'")} AS statement_id, version_key,
       substr(Registration.LastUpdateDate, 1, 10) AS statement_date,
       Entity.LegalName AS name, Entity.LegalJurisdiction AS jurisdiction_code,
       CASE WHEN contains(Entity.LegalJurisdiction, '-')
            THEN coalesce(s.name || ', ' || c.name, Entity.LegalJurisdiction)
            ELSE coalesce(s.name, Entity.LegalJurisdiction) END AS jurisdiction_name,
       Entity.EntityCreationDate AS founding_date,
       CASE WHEN Entity.RegistrationAuthority.RegistrationAuthorityEntityID IS NOT NULL
              OR Entity.RegistrationAuthority.RegistrationAuthorityID IS NOT NULL
            THEN Entity.RegistrationAuthority.RegistrationAuthorityEntityID END AS registry_id
FROM v
LEFT JOIN jurisdictions s ON s.code = v.Entity.LegalJurisdiction
LEFT JOIN jurisdictions c ON c.code = split_part(v.Entity.LegalJurisdiction, '-', 1)
"""


def relationship_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership-or-control edge fields of each valid relationship version."""
    firsts = _valid_first(spark, data_dir, "rr", ids.relationship_version_key(), RELATIONSHIP_FIELDS)
    return firsts.select(
        ids.statement_id("version_key", OOC).alias("statement_id"),
        "version_key",
        dates.first10("Registration.LastUpdateDate").alias("statement_date"),
        F.col("Relationship.StartNode.NodeID").alias("subject_lei"),
        F.col("Relationship.EndNode.NodeID").alias("party_lei"),
        mapping.interest_start_date().alias("start_date"),
        F.concat(F.lit("LEI RelationshipType: "), F.col("Relationship.RelationshipType")).alias("details"),
        mapping.is_verified().alias("verified"))


RELATIONSHIP_STATEMENTS_SQL = f"""
WITH f AS (SELECT file_id, published_at, file_kind FROM register_files),
l AS (
  SELECT r.*, f.published_at,
         CASE f.file_kind WHEN 'full' THEN 0 WHEN 'IntraDay' THEN 1 WHEN 'LastDay' THEN 2
              WHEN 'LastWeek' THEN 3 ELSE 4 END AS kind_rank,
         Relationship.StartNode.NodeID || '_' || Relationship.EndNode.NodeID || '_' ||
         Relationship.RelationshipType || '_' || Registration.LastUpdateDate AS version_key
  FROM rr_records r JOIN f USING (file_id)),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY version_key
                                 ORDER BY published_at, kind_rank, file_id, position) AS rn
    FROM l WHERE ({rule_sql('rr')}) IS NULL AND version_key IS NOT NULL)
  WHERE rn = 1)
SELECT {sid_sql("version_key || '-ownershipOrControlStatement'")} AS statement_id, version_key,
       substr(Registration.LastUpdateDate, 1, 10) AS statement_date,
       Relationship.StartNode.NodeID AS subject_lei, Relationship.EndNode.NodeID AS party_lei,
       coalesce(
         list_filter(Relationship.RelationshipPeriods, lambda p: p.StartDate IS NOT NULL
                     AND p.PeriodType = 'RELATIONSHIP_PERIOD')[-1].StartDate,
         list_filter(Relationship.RelationshipPeriods, lambda p: p.StartDate IS NOT NULL
                     AND p.PeriodType IS NOT NULL AND p.PeriodType <> 'RELATIONSHIP_PERIOD')[-1].StartDate,
         '') AS start_date,
       'LEI RelationshipType: ' || Relationship.RelationshipType AS details,
       coalesce(Registration.ValidationSources = 'FULLY_CORROBORATED', false) AS verified
FROM v
"""


def exception_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exception versions of a known category and a reason of a family.

    Every column is a function of the version key, so no copy needs choosing;
    the distinct is a map-side-combined aggregate on the key columns.
    """
    recs = read_table(spark, data_dir, "repex_records")
    files = read_table(spark, data_dir, "register_files").select(
        "file_id", F.col("content_date").alias("ContentDate"))
    df = recs.join(files, "file_id", "left").select(
        ids.exception_version_key().alias("version_key"), "LEI", "ExceptionCategory",
        "ExceptionReason", "ContentDate", F.col("ExceptionReference").isNotNull().alias("has_reference"))
    df = df.where(F.col("version_key").isNotNull()
                  & F.col("ExceptionCategory").isin(*EXCEPTION_CATEGORIES)
                  & reason_family().isNotNull())
    return df.distinct()


def exception_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder unknown-entity or unknown-person statement of each exception version."""
    df = exception_versions(spark, data_dir)
    family = reason_family()
    return df.select(
        ids.statement_id("version_key", party_statement_type(family)).alias("statement_id"), "version_key",
        party_type(family).alias("party_type"), family.alias("family"),
        dates.first10("ContentDate").alias("statement_date"), "has_reference")


def _family_case(reason: str = "ExceptionReason") -> str:
    whens = " ".join(f"WHEN '{r}' THEN '{f}'" for r, f in REASON_FAMILY.items())
    return f"CASE {reason} {whens} END"


def _categories() -> str:
    return ", ".join(f"'{c}'" for c in EXCEPTION_CATEGORIES)


EXCEPTION_VERSIONS_SQL = f"""
WITH x AS (
  SELECT DISTINCT r.LEI || '_' || r.ExceptionCategory || '_' || r.ExceptionReason || '_' ||
           coalesce(sha256(r.ExceptionReference), 'None') || '_' || f.content_date AS version_key,
         r.LEI, r.ExceptionCategory, r.ExceptionReason, f.content_date AS ContentDate,
         r.ExceptionReference IS NOT NULL AS has_reference,
         {_family_case('r.ExceptionReason')} AS family
  FROM repex_records r LEFT JOIN register_files f USING (file_id)),
v AS (SELECT *, CASE WHEN family IN ('NATURAL_PERSONS', 'NO_KNOWN_PERSON') THEN 'personStatement'
                     ELSE 'entityStatement' END AS party_statement
      FROM x WHERE version_key IS NOT NULL AND family IS NOT NULL
      AND ExceptionCategory IN ({_categories()}))
"""

EXCEPTION_PARTIES_SQL = EXCEPTION_VERSIONS_SQL + f"""
SELECT {sid_sql("version_key || '-' || party_statement")} AS statement_id, version_key,
       CASE WHEN family IN ('NATURAL_PERSONS', 'NO_KNOWN_PERSON') THEN 'unknownPerson'
            ELSE 'unknownEntity' END AS party_type,
       family, substr(ContentDate, 1, 10) AS statement_date, has_reference
FROM v
"""


def exception_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge from the reporting entity to its placeholder party, per exception version."""
    df = exception_versions(spark, data_dir)
    person = reason_family().isin(*PERSON_FAMILIES)
    return df.select(
        ids.statement_id("version_key", OOC).alias("statement_id"), "version_key",
        ids.statement_id("version_key", party_statement_type(reason_family())).alias("party_id"),
        F.when(person, F.lit("describedByPersonStatement"))
        .otherwise(F.lit("describedByEntityStatement")).alias("party_field"),
        mapping.exception_interest_level().alias("interest_level"),
        F.lit("A controlling interest.").alias("details"),
        F.col("LEI").alias("subject_lei"))


EXCEPTION_EDGES_SQL = EXCEPTION_VERSIONS_SQL + f"""
SELECT {sid_sql("version_key || '-ownershipOrControlStatement'")} AS statement_id, version_key,
       {sid_sql("version_key || '-' || party_statement")} AS party_id,
       CASE WHEN family IN ('NATURAL_PERSONS', 'NO_KNOWN_PERSON') THEN 'describedByPersonStatement'
            ELSE 'describedByEntityStatement' END AS party_field,
       CASE ExceptionCategory WHEN 'ULTIMATE_ACCOUNTING_CONSOLIDATION_PARENT' THEN 'indirect'
            WHEN 'DIRECT_ACCOUNTING_CONSOLIDATION_PARENT' THEN 'direct' ELSE 'unknown' END AS interest_level,
       'A controlling interest.' AS details, LEI AS subject_lei
FROM v
"""


def exception_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party (ordinal 0) then edge (ordinal 1) of each exception version of a known family.

    Records with a reason or category outside the code lists emit nothing and
    are written, with their file and position, to a quarantine table below
    the shared folder.
    """
    recs = read_table(spark, data_dir, "repex_records")
    unknown = ~F.coalesce(F.col("ExceptionCategory").isin(*EXCEPTION_CATEGORIES), F.lit(False)) \
        | reason_family().isNull()
    recs.where(unknown).select("file_id", "position", "LEI", "ExceptionCategory", "ExceptionReason",
                               F.lit("unknown_code").alias("rule")) \
        .write.parquet(f"{new_output_dir(spark, 'exception_statements')}/quarantine")
    df = exception_versions(spark, data_dir)
    party = party_statement_type(reason_family())
    pair = F.array(
        F.struct(F.lit(0).alias("ordinal"), ids.statement_id("version_key", party).alias("statement_id"),
                 party.alias("statement_type")),
        F.struct(F.lit(1).alias("ordinal"), ids.statement_id("version_key", OOC).alias("statement_id"),
                 F.lit(OOC).alias("statement_type")))
    return df.select("version_key", F.inline(pair))


EXCEPTION_STATEMENTS_SQL = EXCEPTION_VERSIONS_SQL + f"""
SELECT version_key, 0 AS ordinal, {sid_sql("version_key || '-' || party_statement")} AS statement_id,
       party_statement AS statement_type
FROM v
UNION ALL
SELECT version_key, 1, {sid_sql("version_key || '-ownershipOrControlStatement'")},
       'ownershipOrControlStatement'
FROM v
"""
