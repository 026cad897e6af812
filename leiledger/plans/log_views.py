"""Views of a committed statement log and its state: heads, references, rewrites, voids, order.

The log is written by :mod:`leiledger.plans.transform` one run at a time.
These views read it back: series heads and current exceptions are the latest
row per key over committed runs (a ``max_by`` aggregate), the reference index
is the flat endpoint list of live edges, and the rest are filters of the log.
The registered queries build the log once per session and data folder (two
runs: the full publications, then every later file) and share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions.mapping import Publication
from leiledger.operators.ordering import global_rank
from leiledger.plans import transform as tr
from leiledger.schemas import OOC
from leiledger.session import TABLE_CODEC, new_output_dir

#: The runs that make up the log of a folder of landed files; a repair comes after them.
LANDED_RUNS = 2

_LEDGERS: dict[tuple[str, str], tr.Ledger] = {}
#: Per log: the state that its last run over landed files found, and what that run made of it.
_LAST_RUNS: dict[tuple[str, str], tuple[tr.RunState, dict[str, DataFrame]]] = {}

LOG_ORDER = ["run_id", "phase", "arrival", "ordinal", "series_key", "statement_id"]


def ledger_for(spark: SparkSession, data_dir: str, pub: Publication = Publication()) -> tr.Ledger:
    """The statement log of ``data_dir`` for this session, built by two committed runs on first use."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _LEDGERS:
        ledger = tr.Ledger(new_output_dir(spark, "statement_log"))
        for run_id, files in enumerate(tr.run_files(spark, data_dir), start=1):
            state = tr.load_state(spark, ledger, run_id)
            parts = tr.plan_run(spark, data_dir, tr.file_changes(spark, data_dir, files), state, pub)
            tr.write_run(spark, parts, ledger, run_id, pub)
        _LEDGERS[key], _LAST_RUNS[key] = ledger, (state, parts)
    return _LEDGERS[key]


def log_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statements of the recorded runs over landed files; a run that did not finish is not part of the log."""
    return tr.recorded(spark, ledger_for(spark, data_dir)).where(F.col("run_id") <= LANDED_RUNS)


def state_of(spark: SparkSession, data_dir: str, before: int = LANDED_RUNS + 1) -> tr.RunState:
    return tr.load_state(spark, ledger_for(spark, data_dir), before)


def transform_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole statement log: both runs, every statement, replacement, void and re-issue."""
    return tr.log_view(log_of(spark, data_dir))


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second run: every later file applied on top of the state the full load left."""
    return tr.log_view(log_of(spark, data_dir).where(F.col("run_id") == 2))


def series_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest statement per series over the log; a void can be the head."""
    log = log_of(spark, data_dir)
    # Within a series this is the order of the log; the rest of the row rides along.
    last = F.max(F.struct(*[c for c in LOG_ORDER if c != "series_key"], "statement_type", "is_void"))
    return log.groupBy("series_key").agg(last.alias("h")).select(
        "series_key", F.col("h.statement_id").alias("head_id"), F.col("h.statement_type").alias("statement_type"),
        F.col("h.is_void").alias("is_void"), F.col("h.run_id").alias("run_id"))


def _live_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    heads = state_of(spark, data_dir).heads
    return heads.where((F.col("kind") == "rr") & ~F.col("is_void") & F.col("head_id").isNotNull())


def reference_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity statement → live relationship edges that track it (subject always, party if tracked)."""
    return tr.tracked_ends(_live_edges(spark, data_dir)).select(
        F.col("entity_id").alias("entity_statement_id"), F.col("head_id").alias("edge_statement_id"),
        "series_key", "end")


def _second_run(spark: SparkSession, data_dir: str) -> tuple[tr.RunState, dict[str, DataFrame]]:
    """The state before the second run, and the run's tables: those it wrote, its moved heads and live edges.

    They are read from what the run wrote while the log was built, so no record is looked at again.
    """
    ledger_for(spark, data_dir)
    return _LAST_RUNS[spark.sparkContext.applicationId, data_dir]


def _second_run_parts(spark: SparkSession, data_dir: str) -> dict:
    return _second_run(spark, data_dir)[1]


def affected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the second run whose tracked endpoint entity head was replaced or voided."""
    parts = _second_run_parts(spark, data_dir)
    return tr.affected_edges(parts["moves"], parts["live_edges"]).select(
        F.col("head_id").alias("edge_statement_id"), "series_key", "end",
        F.col("entity_id").alias("old_entity_id"), F.col("new_id").alias("new_entity_id"))


def pending_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per affected edge of the second run, the map of old to new endpoint IDs."""
    parts = _second_run_parts(spark, data_dir)
    return tr.pending_rewrites(tr.affected_edges(parts["moves"], parts["live_edges"])).select(
        F.col("head_id").alias("edge_statement_id"), "series_key", "rewrites")


def cancel_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges stored before the second run that pointed at a moved entity but got their own update.

    Their pending re-issue is dropped: the edge's series has a newer head from
    the run's own records, which already resolved the endpoints as of arrival.
    """
    state, parts = _second_run(spark, data_dir)
    prior_live = state.heads.where((F.col("kind") == "rr") & ~F.col("is_void"))
    hit = tr.affected_edges(parts["moves"], prior_live)
    touched = parts["statements"].where((F.col("kind") == "rr") & (F.col("phase") == 0)).select("series_key")
    return hit.join(touched, "series_key", "left_semi").select(
        F.col("head_id").alias("edge_statement_id"), "series_key").distinct()


def reissue_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges re-issued at the end of a run with new endpoints, a new ID and a link to the old edge."""
    return tr.log_view(log_of(spark, data_dir).where(F.col("rule") == 13))


def current_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (LEI, category): the last exception's edge, party, party type, reason and reference."""
    slots = state_of(spark, data_dir).slots

    def s(path: str):
        return F.get_json_object("state", f"$.slot.{path}")

    return slots.where(s("ooc_id").isNotNull() | s("other_id").isNotNull()).select(
        "slot_key", s("ooc_id").alias("edge_id"), s("other_id").alias("party_id"),
        s("entity_type").alias("party_type"), s("reason").alias("reason"), s("reference").alias("reference"))


def previous_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement that replaces another, with the statement it replaces, across runs."""
    return tr.log_view(log_of(spark, data_dir).where(F.col("replaces").isNotNull()))


def supersede_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attempt to void or replace a statement, and what became of it.

    The first attempt on a target is ``voided`` or ``replaced``.  Later ones leave the
    target alone: a void is dropped (``dropped_void``, no statement), and a replacement
    is written without the link (``unlinked_replacement``).
    """
    took = log_of(spark, data_dir).where(F.col("replaces").isNotNull()).select(
        F.col("replaces").alias("target_id"), F.when(F.col("is_void"), "voided").otherwise("replaced").alias("decision"),
        "statement_id", "rule", "record_key", "run_id")
    return took.unionByName(tr.recorded(spark, ledger_for(spark, data_dir), "withheld"))


def void_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party tombstones: retirements, exception deletions, reason changes and supersessions."""
    log = log_of(spark, data_dir)
    return tr.log_view(log.where(F.col("is_void") & (F.col("statement_type") != OOC)))


def void_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge tombstones: relationship deletions and retirements, exception deletions."""
    log = log_of(spark, data_dir)
    return tr.log_view(log.where(F.col("is_void") & (F.col("statement_type") == OOC)))


def exception_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder parties voided because a consolidation relationship filled the exception's slot."""
    return tr.log_view(log_of(spark, data_dir).where(F.col("rule") == 8))


def resolve_entity_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint LEIs of every run's records with the entity statement ID they resolve to at their arrival."""
    r = tr.recorded(spark, ledger_for(spark, data_dir), "resolved")
    return r.select(F.substring("lookup_id", 1, 1).alias("end"), F.expr("substring(lookup_id, 3)").alias("record_key"),
                    "lei", "resolved_id")


def all_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity, relationship and exception statements of the log in one feed (no voids, no re-issues)."""
    log = log_of(spark, data_dir)
    return tr.log_view(log.where(~F.col("is_void") & (F.col("phase") == 0)))


def dangling_ends(log: DataFrame) -> DataFrame:
    """(edge_id, endpoint, named_id, problem) for each end of a live edge that names no current statement.

    An edge is live if it is no void and nothing replaces or voids it.  One row per
    statement ID says whether the log holds it and what became of it; edges meet those
    rows by ID, so the many edges of one parent are split like any skewed join.
    """
    known = log.select("statement_id", F.lit(True).alias("written"), F.col("is_void").alias("voided"),
                       F.lit(False).alias("replaced"))
    superseded = log.where(F.col("replaces").isNotNull()).select(
        F.col("replaces").alias("statement_id"), F.lit(False).alias("written"), F.col("is_void").alias("voided"),
        F.lit(True).alias("replaced"))
    fate = known.unionByName(superseded).groupBy("statement_id").agg(
        *[F.max(c).alias(c) for c in ("written", "voided", "replaced")])
    edges = log.where((F.col("statement_type") == OOC) & ~F.col("is_void")) \
        .join(fate.where("replaced").select("statement_id"), "statement_id", "left_anti")
    ends = edges.select(F.col("statement_id").alias("edge_id"), F.inline(F.array(
        F.struct(F.lit("subject").alias("endpoint"), F.col("subject_id").alias("named_id")),
        F.struct(F.lit("party").alias("endpoint"), F.col("party_id").alias("named_id")))))
    named = ends.join(fate.withColumnRenamed("statement_id", "named_id"), "named_id", "left")
    problem = (F.when(~F.coalesce("written", F.lit(False)), F.lit("missing"))
               .when(F.col("voided"), F.lit("voided")).when(F.col("replaced"), F.lit("replaced")))
    return named.select("edge_id", "endpoint", "named_id", problem.alias("problem")).where("problem IS NOT NULL")


def endpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ends of live ownership edges that name a missing, voided or replaced statement."""
    return dangling_ends(log_of(spark, data_dir))


TABLE_OF_TYPE = {"entityStatement": "entity", "personStatement": "person", OOC: "ownership"}


def route_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement's table by statementType; the log is written partitioned by that table."""
    log = log_of(spark, data_dir)
    table = F.try_element_at(F.create_map(*[F.lit(x) for kv in TABLE_OF_TYPE.items() for x in kv]),
                             F.col("statement_type"))
    routed = log.select("statement_id", "statement_type", table.alias("table"), "statement")
    out = f"{new_output_dir(spark, 'route_statements')}/statements"
    routed.write.partitionBy("table").parquet(out, compression=TABLE_CODEC)
    return spark.read.parquet(out).select("statement_id", "statement_type", "table")


def statement_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log in output order with its 1-based position: runs, records in arrival order, then re-issues."""
    log = log_of(spark, data_dir).select(*LOG_ORDER, "kind", "rule")
    ranked = global_rank(log, LOG_ORDER, "position")
    return ranked.select("position", "run_id", "phase", F.col("arrival.file_id").alias("file_id"),
                         F.col("arrival.position").alias("record_position"), "ordinal", "kind", "rule",
                         "statement_id")


def statement_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per statement table (entity, person, ownership) of the log, and a grand total (null table)."""
    log = log_of(spark, data_dir)
    table = F.try_element_at(F.create_map(*[F.lit(x) for kv in TABLE_OF_TYPE.items() for x in kv]),
                             F.col("statement_type"))
    return log.select(table.alias("table_name")).rollup("table_name").agg(F.count(F.lit(1)).alias("row_count"))
