"""Shared SQL text for the plain-SQL statements of the ingest and change queries.

``ARRIVALS`` is one row per record row of the three feeds with its file's
publication columns, keys, first failing validation rule and arrival ranks.
Queries over it state their results in ordinary SQL; the tests run them on
DuckDB beside the Spark plans.
"""

from __future__ import annotations

from leiledger.schemas import EXCEPTION_CATEGORIES, REASON_FAMILY, REQUIRED_FIELDS


def _missing(paths) -> str:
    return " OR ".join(f"({p} IS NULL OR {p} = '')" for p in paths)


def _date_ok(col: str) -> str:
    return (f"(coalesce(regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false) "
            f"AND try_strptime(substr({col}, 1, 10), '%Y-%m-%d') IS NOT NULL)")


def _list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def rule_sql(feed: str) -> str:
    stamp = "ContentDate" if feed == "repex" else "Registration.LastUpdateDate"
    parts = [f"WHEN {_missing(REQUIRED_FIELDS[feed])} THEN 'missing_required'"]
    if feed == "repex":
        parts.append(f"WHEN ExceptionCategory NOT IN ({_list(EXCEPTION_CATEGORIES)}) "
                     f"OR ExceptionReason NOT IN ({_list(REASON_FAMILY)}) THEN 'unknown_code'")
    parts.append(f"WHEN NOT {_date_ok(stamp)} THEN 'bad_timestamp'")
    return "CASE " + " ".join(parts) + " END"


FILES = """
files AS (
  SELECT file_id, feed AS file_feed, file_kind, published_at, content_date,
         CASE feed WHEN 'lei' THEN 0 WHEN 'rr' THEN 1 ELSE 2 END AS feed_rank,
         CASE file_kind WHEN 'full' THEN 0 WHEN 'IntraDay' THEN 1 WHEN 'LastDay' THEN 2
                        WHEN 'LastWeek' THEN 3 ELSE 4 END AS kind_rank
  FROM register_files)
"""

ARRIVALS = f"""
{FILES},
lei_x AS (
  SELECT 'lei' AS feed, file_id, position, file_kind, published_at, feed_rank, kind_rank,
         LEI AS lei, Registration.LastUpdateDate AS last_update,
         Registration.RegistrationStatus AS status,
         LEI || '_' || Registration.LastUpdateDate AS version_key,
         NULL::VARCHAR AS deleted_at, LEI AS series_key,
         NULL::VARCHAR AS category, NULL::VARCHAR AS reason, NULL::VARCHAR AS reference,
         NULL::VARCHAR AS parent, NULL::VARCHAR AS rel_type,
         {rule_sql('lei')} AS rule
  FROM (SELECT * FROM lei_records JOIN files USING (file_id))),
rr_x AS (
  SELECT 'rr' AS feed, file_id, position, file_kind, published_at, feed_rank, kind_rank,
         Relationship.StartNode.NodeID AS lei, Registration.LastUpdateDate AS last_update,
         Registration.RegistrationStatus AS status,
         Relationship.StartNode.NodeID || '_' || Relationship.EndNode.NodeID || '_' ||
           Relationship.RelationshipType || '_' || Registration.LastUpdateDate AS version_key,
         Extension.Deletion.DeletedAt AS deleted_at,
         Relationship.StartNode.NodeID || '_' || Relationship.EndNode.NodeID || '_' ||
           Relationship.RelationshipType AS series_key,
         NULL::VARCHAR AS category, NULL::VARCHAR AS reason, NULL::VARCHAR AS reference,
         Relationship.EndNode.NodeID AS parent, Relationship.RelationshipType AS rel_type,
         {rule_sql('rr')} AS rule
  FROM (SELECT * FROM rr_records JOIN files USING (file_id))),
repex_x AS (
  SELECT 'repex' AS feed, file_id, position, file_kind, published_at, feed_rank, kind_rank,
         LEI AS lei, ContentDate AS last_update, NULL::VARCHAR AS status,
         LEI || '_' || ExceptionCategory || '_' || ExceptionReason || '_' ||
           coalesce(sha256(ExceptionReference), 'None') || '_' || ContentDate AS version_key,
         Extension.Deletion.DeletedAt AS deleted_at,
         LEI || '_' || ExceptionCategory || '_' || ExceptionReason AS series_key,
         ExceptionCategory AS category, ExceptionReason AS reason,
         ExceptionReference AS reference, NULL::VARCHAR AS parent, NULL::VARCHAR AS rel_type,
         {rule_sql('repex')} AS rule
  FROM (SELECT *, content_date AS ContentDate FROM repex_records JOIN files USING (file_id))),
arrivals AS (
  SELECT *, CASE WHEN deleted_at IS NOT NULL THEN version_key || '_' || deleted_at
                 ELSE version_key END AS dedup_key
  FROM (SELECT * FROM lei_x UNION ALL SELECT * FROM rr_x UNION ALL SELECT * FROM repex_x))
"""

ORDER = "published_at, feed_rank, kind_rank, file_id, position"

# First arrival of each valid (feed, version key, DeletedAt) over the rows of ``src``.
FIRSTS = """
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, dedup_key
                                 ORDER BY published_at, feed_rank, kind_rank, file_id, position) AS rn
    FROM {src} WHERE rule IS NULL AND dedup_key IS NOT NULL)
  WHERE rn = 1)
"""
