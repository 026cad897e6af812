"""Per-record views of the landed feeds: keys, IDs and the mapped statement fields.

Each function takes ``(spark, data_dir)`` and returns one row per record (or
per distinct version) with flat columns.  They are narrow projections: no
shuffle except where a distinct or a join to the catalogue is part of the
definition.  The ``*_SQL`` constants state the same results in plain SQL over
the landed tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions import dates, ids, mapping
from leiledger.functions.mapping import Publication
from leiledger.schemas import OOC
from leiledger.session import new_output_dir
from leiledger.sources.tables import read_table

# Shared SQL fragment: sid() over a column ``h`` holding md5 hex.
_SID = "substr({h},1,8)||'-'||substr({h},9,4)||'-'||substr({h},13,4)||'-'||substr({h},17,4)||'-'||substr({h},21,12)"


def sid_sql(text_expr: str) -> str:
    h = f"md5({text_expr})"
    return _SID.format(h=h)


def _repex_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = read_table(spark, data_dir, "repex_records")
    files = read_table(spark, data_dir, "register_files").select(
        "file_id", F.col("content_date").alias("ContentDate"))
    return recs.join(files, "file_id", "left")


def version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version key and deduplication key of every record row of the three feeds."""
    parts = []
    for feed, table in (("lei", "lei_records"), ("rr", "rr_records")):
        df = read_table(spark, data_dir, table)
        parts.append(df.select(F.lit(feed).alias("feed"), "file_id", "position",
                               ids.version_key_for(feed).alias("version_key"),
                               ids.deleted_at_for(feed).alias("deleted_at")))
    rx = _repex_with_dates(spark, data_dir)
    parts.append(rx.select(F.lit("repex").alias("feed"), "file_id", "position",
                           ids.version_key_for("repex").alias("version_key"),
                           ids.deleted_at_for("repex").alias("deleted_at")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("feed", "file_id", "position", "version_key",
                      ids.dedup_key(F.col("version_key"), F.col("deleted_at")).alias("dedup_key"))


VERSION_KEYS_SQL = """
SELECT 'lei' AS feed, file_id, position,
       LEI || '_' || Registration.LastUpdateDate AS version_key,
       LEI || '_' || Registration.LastUpdateDate AS dedup_key
FROM lei_records
UNION ALL
SELECT 'rr', file_id, position, vk,
       CASE WHEN d IS NOT NULL THEN vk || '_' || d ELSE vk END
FROM (SELECT file_id, position, Extension.Deletion.DeletedAt AS d,
             Relationship.StartNode.NodeID || '_' || Relationship.EndNode.NodeID || '_' ||
             Relationship.RelationshipType || '_' || Registration.LastUpdateDate AS vk
      FROM rr_records)
UNION ALL
SELECT 'repex', file_id, position, vk,
       CASE WHEN d IS NOT NULL THEN vk || '_' || d ELSE vk END
FROM (SELECT r.file_id, r.position, r.Extension.Deletion.DeletedAt AS d,
             r.LEI || '_' || r.ExceptionCategory || '_' || r.ExceptionReason || '_' ||
             coalesce(sha256(r.ExceptionReference), 'None') || '_' || f.content_date AS vk
      FROM repex_records r LEFT JOIN register_files f USING (file_id))
"""


def statement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement ID of each distinct record version (exceptions: the placeholder party's)."""
    keys = version_keys(spark, data_dir).where(F.col("version_key").isNotNull()) \
        .select("feed", "version_key").distinct()
    role = F.when(F.col("feed") == "rr", F.lit(OOC)).otherwise(F.lit("entityStatement"))
    return keys.select("feed", "version_key", ids.statement_id("version_key", role).alias("statement_id"))


STATEMENT_IDS_SQL = f"""
SELECT DISTINCT feed, version_key,
       {sid_sql("version_key || '-' || CASE WHEN feed = 'rr' THEN 'ownershipOrControlStatement' ELSE 'entityStatement' END")} AS statement_id
FROM ({VERSION_KEYS_SQL}) WHERE version_key IS NOT NULL
"""


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of each record: LEI, relationship triple, or the exception's party, edge and slot."""
    null = F.lit(None).cast("string")
    lei = read_table(spark, data_dir, "lei_records").select(
        F.lit("lei").alias("feed"), "file_id", "position", F.col("LEI").alias("series_key"),
        null.alias("edge_series_key"), null.alias("slot_key"))
    rr = read_table(spark, data_dir, "rr_records").select(
        F.lit("rr").alias("feed"), "file_id", "position",
        ids.relationship_series_key().alias("series_key"), null.alias("edge_series_key"),
        null.alias("slot_key"))
    rx = read_table(spark, data_dir, "repex_records").select(
        F.lit("repex").alias("feed"), "file_id", "position",
        ids.exception_party_series().alias("series_key"),
        ids.exception_edge_series().alias("edge_series_key"),
        ids.exception_slot().alias("slot_key"))
    return lei.unionByName(rr).unionByName(rx)


SERIES_KEYS_SQL = """
SELECT 'lei' AS feed, file_id, position, LEI AS series_key,
       NULL::VARCHAR AS edge_series_key, NULL::VARCHAR AS slot_key FROM lei_records
UNION ALL
SELECT 'rr', file_id, position, Relationship.StartNode.NodeID || '_' || Relationship.EndNode.NodeID
       || '_' || Relationship.RelationshipType, NULL, NULL FROM rr_records
UNION ALL
SELECT 'repex', file_id, position,
       LEI || '_' || ExceptionCategory || '_' || ExceptionReason || '_entity',
       LEI || '_' || ExceptionCategory || '_' || ExceptionReason || '_ownership',
       LEI || '_' || ExceptionCategory FROM repex_records
"""


def statement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date written in each entity version's LastUpdateDate, in its own offset.

    Versions without a valid date keep a null one and are also written to a
    quarantine table, with the text found and the rule they break.
    """
    dated = read_table(spark, data_dir, "lei_records").select(
        "file_id", "position", F.col("Registration.LastUpdateDate").alias("found"),
        dates.calendar_date("Registration.LastUpdateDate").alias("statement_date"))
    dated.where(F.col("statement_date").isNull()) \
        .select(F.lit("lei").alias("feed"), "file_id", "position", "found", F.lit("bad_timestamp").alias("rule")) \
        .write.parquet(f"{new_output_dir(spark, 'statement_dates')}/quarantine")
    return dated.select("file_id", "position", "statement_date")


STATEMENT_DATES_SQL = """
SELECT file_id, position,
       CASE WHEN regexp_matches(Registration.LastUpdateDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(substr(Registration.LastUpdateDate, 1, 10), '%Y-%m-%d') IS NOT NULL
            THEN substr(Registration.LastUpdateDate, 1, 10) END AS statement_date
FROM lei_records
"""


def publication_details(spark: SparkSession, data_dir: str, pub: Publication = Publication()) -> DataFrame:
    """The publication block of each distinct entity version, dated with the run date."""
    keys = read_table(spark, data_dir, "lei_records").select(
        ids.entity_version_key().alias("version_key")).where("version_key IS NOT NULL").distinct()
    block = mapping.publication_details(pub)
    return keys.select("version_key", block.publicationDate.alias("publication_date"),
                       block.bodsVersion.alias("bods_version"), block.license.alias("license"),
                       block.publisher.getField("name").alias("publisher_name"))


PUBLICATION_DETAILS_SQL = """
SELECT DISTINCT LEI || '_' || Registration.LastUpdateDate AS version_key,
       '2024-02-01' AS publication_date, '0.2' AS bods_version,
       'https://creativecommons.org/publicdomain/zero/1.0/' AS license,
       NULL::VARCHAR AS publisher_name
FROM lei_records WHERE LEI || '_' || Registration.LastUpdateDate IS NOT NULL
"""


def addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered and business address of each entity version, one row each."""
    df = read_table(spark, data_dir, "lei_records")
    return (df.select("file_id", "position",
                      F.posexplode(mapping.statement_addresses("Entity")).alias("ordinal", "a"))
              .select("file_id", "position", F.col("a.type").alias("type"),
                      F.col("a.address").alias("address"), F.col("a.country").alias("country"),
                      F.col("a.postCode").alias("post_code")))


ADDRESSES_SQL = """
SELECT file_id, position, 'registered' AS type,
       Entity.LegalAddress.FirstAddressLine || ', ' || Entity.LegalAddress.City AS address,
       Entity.LegalAddress.Country AS country, Entity.LegalAddress.PostalCode AS post_code
FROM lei_records WHERE Entity.LegalAddress IS NOT NULL
UNION ALL
SELECT file_id, position, 'business',
       Entity.HeadquartersAddress.FirstAddressLine || ', ' || Entity.HeadquartersAddress.City,
       Entity.HeadquartersAddress.Country, Entity.HeadquartersAddress.PostalCode
FROM lei_records WHERE Entity.HeadquartersAddress IS NOT NULL
"""


def identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers of each entity version: the LEI, then the registry ID if present."""
    df = read_table(spark, data_dir, "lei_records")
    return (df.select("file_id", "position",
                      F.posexplode(mapping.statement_identifiers("LEI", "Entity")).alias("ordinal", "i"))
              .select("file_id", "position", F.col("ordinal").cast("int").alias("ordinal"),
                      F.col("i.id").alias("id"), F.col("i.scheme").alias("scheme"),
                      F.col("i.schemeName").alias("scheme_name")))


IDENTIFIERS_SQL = """
SELECT file_id, position, 0 AS ordinal, LEI AS id, 'XI-LEI' AS scheme,
       'Global Legal Entity Identifier Index' AS scheme_name FROM lei_records
UNION ALL
SELECT file_id, position, 1, Entity.RegistrationAuthority.RegistrationAuthorityEntityID, NULL,
       Entity.RegistrationAuthority.RegistrationAuthorityID FROM lei_records
WHERE Entity.RegistrationAuthority.RegistrationAuthorityEntityID IS NOT NULL
   OR Entity.RegistrationAuthority.RegistrationAuthorityID IS NOT NULL
"""


def source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source type list of each entity and relationship version."""
    parts = [read_table(spark, data_dir, t).select(
        F.lit(f).alias("feed"), "file_id", "position", mapping.source_types().alias("source_types"))
        for f, t in (("lei", "lei_records"), ("rr", "rr_records"))]
    return parts[0].unionByName(parts[1])


SOURCE_TYPES_SQL = """
SELECT 'lei' AS feed, file_id, position,
       CASE WHEN Registration.ValidationSources = 'FULLY_CORROBORATED'
            THEN ['officialRegister', 'verified'] ELSE ['officialRegister'] END AS source_types
FROM lei_records
UNION ALL
SELECT 'rr', file_id, position,
       CASE WHEN Registration.ValidationSources = 'FULLY_CORROBORATED'
            THEN ['officialRegister', 'verified'] ELSE ['officialRegister'] END
FROM rr_records
"""


def interest_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest start date of each relationship version, from its periods."""
    return read_table(spark, data_dir, "rr_records").select(
        "file_id", "position", mapping.interest_start_date().alias("start_date"))


INTEREST_START_DATES_SQL = """
SELECT file_id, position,
  coalesce(
    list_filter(Relationship.RelationshipPeriods, lambda p: p.StartDate IS NOT NULL
                AND p.PeriodType = 'RELATIONSHIP_PERIOD')[-1].StartDate,
    list_filter(Relationship.RelationshipPeriods, lambda p: p.StartDate IS NOT NULL
                AND p.PeriodType IS NOT NULL AND p.PeriodType <> 'RELATIONSHIP_PERIOD')[-1].StartDate,
    '') AS start_date
FROM rr_records
"""


def interest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest level of each exception edge (from its category) and relationship edge."""
    rx = read_table(spark, data_dir, "repex_records").select(
        F.lit("repex").alias("feed"), "file_id", "position",
        mapping.exception_interest_level().alias("interest_level"))
    rr = read_table(spark, data_dir, "rr_records").select(
        F.lit("rr").alias("feed"), "file_id", "position",
        mapping.relationship_interest_level().alias("interest_level"))
    return rx.unionByName(rr)


INTEREST_LEVELS_SQL = """
SELECT 'repex' AS feed, file_id, position,
       CASE ExceptionCategory WHEN 'ULTIMATE_ACCOUNTING_CONSOLIDATION_PARENT' THEN 'indirect'
            WHEN 'DIRECT_ACCOUNTING_CONSOLIDATION_PARENT' THEN 'direct' ELSE 'unknown' END AS interest_level
FROM repex_records
UNION ALL
SELECT 'rr', file_id, position, 'unknown' FROM rr_records
"""


def parent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception category each consolidation relationship fills (null for other types)."""
    return read_table(spark, data_dir, "rr_records").select(
        "file_id", "position", mapping.parent_category().alias("category"))


PARENT_CATEGORIES_SQL = """
SELECT file_id, position,
       CASE Relationship.RelationshipType
            WHEN 'IS_DIRECTLY_CONSOLIDATED_BY' THEN 'DIRECT_ACCOUNTING_CONSOLIDATION_PARENT'
            WHEN 'IS_ULTIMATELY_CONSOLIDATED_BY' THEN 'ULTIMATE_ACCOUNTING_CONSOLIDATION_PARENT'
       END AS category
FROM rr_records
"""


def annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provenance note of each entity and relationship version."""
    lei = read_table(spark, data_dir, "lei_records").select(
        F.lit("lei").alias("feed"), "file_id", "position", mapping.entity_note().alias("description"))
    rr = read_table(spark, data_dir, "rr_records").select(
        F.lit("rr").alias("feed"), "file_id", "position",
        mapping.relationship_note().alias("description"))
    return lei.unionByName(rr).select("*", F.lit("commenting").alias("motivation"),
                                      F.lit("/").alias("pointer"))


ANNOTATIONS_SQL = """
SELECT 'lei' AS feed, file_id, position,
       'GLEIF data for this entity - LEI: ' || LEI || '; Registration Status: ' ||
       Registration.RegistrationStatus AS description, 'commenting' AS motivation, '/' AS pointer
FROM lei_records
UNION ALL
SELECT 'rr', file_id, position,
       'Describes GLEIF relationship: ' || Relationship.StartNode.NodeID || ' is subject, ' ||
       Relationship.EndNode.NodeID || ' is interested party', 'commenting', '/'
FROM rr_records
"""


def jurisdiction_name(df: DataFrame, jurisdictions: DataFrame, code_col: str = "code") -> DataFrame:
    """Add ``jurisdiction_name`` for the jurisdiction code in ``code_col``.

    A subdivision code ``CC-XX`` reads ``'{subdivision}, {country}'``; a country
    code its name; an unknown code stays as it is.  The code list is a small,
    fixed table; the planner broadcasts it after checking its size against
    the broadcast threshold, and falls back to a shuffle join otherwise.
    """
    names = jurisdictions.select(F.col("code").alias("_jc"), F.col("name").alias("_jn"))
    country = jurisdictions.select(F.col("code").alias("_cc"), F.col("name").alias("_cn"))
    code = F.col(code_col)
    is_sub = F.coalesce(code.contains("-"), F.lit(False))
    with_country = df.withColumn("_country_code", F.when(is_sub, F.substring_index(code, "-", 1)).otherwise(code))
    out = (with_country.join(names, code == F.col("_jc"), "left")
           .join(country, F.col("_country_code") == F.col("_cc"), "left"))
    name = F.when(is_sub, F.coalesce(F.concat(F.col("_jn"), F.lit(", "), F.col("_cn")), code)) \
        .otherwise(F.coalesce(F.col("_jn"), code))
    return out.withColumn("jurisdiction_name", name).drop("_jc", "_jn", "_cc", "_cn", "_country_code")


def jurisdiction_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jurisdiction name of each entity version with a jurisdiction code."""
    lei = read_table(spark, data_dir, "lei_records").select(
        "file_id", "position", F.col("Entity.LegalJurisdiction").alias("code")) \
        .where(F.col("code").isNotNull())
    juris = read_table(spark, data_dir, "jurisdictions")
    return jurisdiction_name(lei, juris).select("file_id", "position", "code",
                                                F.col("jurisdiction_name").alias("name"))


JURISDICTION_NAMES_SQL = """
SELECT l.file_id, l.position, l.Entity.LegalJurisdiction AS code,
       CASE WHEN contains(l.Entity.LegalJurisdiction, '-')
            THEN coalesce(s.name || ', ' || c.name, l.Entity.LegalJurisdiction)
            ELSE coalesce(s.name, l.Entity.LegalJurisdiction) END AS name
FROM lei_records l
LEFT JOIN jurisdictions s ON s.code = l.Entity.LegalJurisdiction
LEFT JOIN jurisdictions c ON c.code = split_part(l.Entity.LegalJurisdiction, '-', 1)
WHERE l.Entity.LegalJurisdiction IS NOT NULL
"""


def drop_empty_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each exception keeps its Extension: only when it holds a deletion."""
    df = read_table(spark, data_dir, "repex_records")
    keep = F.col("Extension").isNotNull() & F.col("Extension.Deletion").isNotNull()
    return df.select("file_id", "position", keep.alias("has_extension"),
                     F.when(keep, F.col("Extension.Deletion.DeletedAt")).alias("deleted_at"))


DROP_EMPTY_EXTENSION_SQL = """
SELECT file_id, position,
       (Extension IS NOT NULL AND Extension.Deletion IS NOT NULL) AS has_extension,
       CASE WHEN Extension IS NOT NULL AND Extension.Deletion IS NOT NULL
            THEN Extension.Deletion.DeletedAt END AS deleted_at
FROM repex_records
"""

ATTACH_CONTENT_DATE_SQL = """
SELECT r.file_id, r.position, f.content_date
FROM repex_records r LEFT JOIN register_files f USING (file_id)
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per record table, and a grand-total row with a null table name."""
    parts = [read_table(spark, data_dir, t).select(F.lit(t).alias("table_name"))
             for t in ("lei_records", "rr_records", "repex_records")]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.rollup("table_name").agg(F.count(F.lit(1)).alias("row_count"))


TABLE_COUNTS_SQL = """
SELECT table_name, count(*) AS row_count FROM (
  SELECT 'lei_records' AS table_name FROM lei_records
  UNION ALL SELECT 'rr_records' FROM rr_records
  UNION ALL SELECT 'repex_records' FROM repex_records)
GROUP BY ROLLUP (table_name)
"""
