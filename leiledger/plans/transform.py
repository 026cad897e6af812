"""The transform: a run of new record versions becomes statements, replacements, voids and re-issues.

One run is one acyclic DataFrame plan over the run's new versions and the
state that earlier committed runs left:

1. Keep the versions not processed by an earlier run (left anti-join on the
   deduplication key).
2. Entities: per LEI in arrival order, a new version replaces the head, a
   RETIRED one voids it.  A void's ID hashes the head it voids, so the head
   before each row is the last statement ID hashed once per void since
   (``repeated_void_id``); how many that are comes from a running count.
3. Endpoints: each relationship and exception resolves its LEIs to the entity
   head at its arrival (an as-of join: the latest head before it in the LEI's
   series), else to the stored head, else to the ID of the bare LEI.
4. Relationships: per (start, end, type) series, the same replace/void chain.
5. Exceptions: per (LEI, category) slot, the sequential slot timeline with the
   child's consolidation relationships (module ``slots``).
6. Re-issue: live edges whose tracked endpoint was an entity head replaced or
   voided in this run get new endpoints, a new ID and a link to the old edge.
7. Commit: statements, changed heads, changed slots, processed record keys,
   resolved endpoints, rejected records and withheld voids and links are written below
   ``{root}/<table>/run_id=N`` and the run is recorded in ``{root}/runs`` last.  Readers take only recorded runs, so a run that
   failed before its record is invisible and a retry rewrites it whole.

No series is bound to one task: long ones, also the lookups of a large parent,
are cut into parts that pass one summary row on (``operators.running``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions import bodies, ids, mapping
from leiledger.functions.mapping import Publication
from leiledger.operators.dedup import first_copies
from leiledger.operators.dedup import with_keys
from leiledger.operators.running import long_series, running
from leiledger.operators.validate import with_rule
from leiledger.plans.ingest import keyed_records
from leiledger.plans.record_views import jurisdiction_name
from leiledger.plans.slots import EMISSION_SCHEMA, WITHHELD, slot_folder
from leiledger.plans.statements import party_statement_type, reason_family
from leiledger.schemas import EXCEPTION_CATEGORIES, OOC, PERSON_FAMILIES
from leiledger.session import TABLE_CODEC, is_written, one_row, written_once
from leiledger.sources.tables import publications, read_table

HEAD_COLUMNS = ["kind", "series_key", "head_id", "base_id", "voids", "is_void", "subject_id",
                "party_id", "party_tracked", "subject_lei", "parent_lei", "statement"]
#: Columns of a chain of versions that are not stored with it: keys made of other columns, and the stored heads behind it.
REBUILT = ["feed", "version_key", "dedup_key", "series_key", "p_head", "p_base", "p_voids"]
LOG_COLUMNS = ["run_id", "phase", "arrival", "ordinal", "kind", "rule", "record_key", "series_key",
               "statement_id", "statement_type", "is_void", "replaces", "subject_id", "party_id",
               "party_tracked", "statement"]


@dataclass
class Ledger:
    """Folders of a statement log: per-run partitions of each table plus the run record."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"


@dataclass
class RunState:
    """What committed runs before ``run_id`` left: statements, heads, slots and processed keys.

    ``heads`` and ``slots`` have one row per series and slot.  ``stored_heads``
    and ``stored_slots`` are the rows behind them, one per run that changed
    one: a run picks the few it touches from these before it aggregates them,
    so that the rest of the state is neither shuffled nor copied.
    """

    statements: DataFrame | None = None
    heads: DataFrame | None = None
    slots: DataFrame | None = None
    records: DataFrame | None = None
    stored_heads: DataFrame | None = None
    stored_slots: DataFrame | None = None


def keep(df: DataFrame) -> DataFrame:
    """Rows of a run that several of its outputs read, written once below the shared folder."""
    return written_once(df, "run_tables")


def latest_heads(stored: DataFrame) -> DataFrame:
    """The head that the last run left, per series, with those of its columns that ``stored`` has."""
    carried = [c for c in HEAD_COLUMNS if c in stored.columns and c not in ("kind", "series_key")]
    return stored.groupBy("kind", "series_key").agg(
        F.max_by(F.struct(*carried), "run_id").alias("h")).select("kind", "series_key", "h.*")


def latest_slots(stored: DataFrame) -> DataFrame:
    """The state that the last run left, per exception slot."""
    return stored.groupBy("slot_key").agg(F.max_by("state", "run_id").alias("state"))


def _committed(spark: SparkSession, ledger: Ledger, before: int) -> DataFrame | None:
    if not is_written(spark, ledger.runs):
        return None
    runs = spark.read.parquet(ledger.runs)
    return runs.where(F.col("run_id") < before).select("run_id").distinct()


def recorded(spark: SparkSession, ledger: Ledger, name: str = "statements") -> DataFrame:
    """Rows of one table that runs recorded as finished have written."""
    runs = spark.read.parquet(ledger.runs).select("run_id").distinct()
    return spark.read.parquet(ledger.table(name)).join(runs, "run_id", "left_semi")


def _latest_snapshot(spark: SparkSession, ledger: Ledger, before: int) -> int | None:
    """The newest state snapshot taken at a run before ``before`` (a one-row-per-snapshot table)."""
    if not is_written(spark, ledger.table("snapshots")):
        return None
    snaps = spark.read.parquet(ledger.table("snapshots"))
    return snaps.where(F.col("run_id") < before).select(F.max("run_id")).first()[0]


def load_state(spark: SparkSession, ledger: Ledger, before: int) -> RunState:
    """State of the runs committed before ``before``; heads and slots are the latest per key.

    Heads and slots are read from the newest snapshot plus the changes of the
    runs after it, so a run reads the current state and a bounded tail rather
    than every change ever written.  Processed record keys are the whole
    history by nature: they are what deduplication checks against.
    """
    done = _committed(spark, ledger, before)
    if done is None or done.isEmpty():
        return RunState()
    snap = _latest_snapshot(spark, ledger, before)

    def part(name: str, after: int | None = None) -> DataFrame:
        df = spark.read.parquet(ledger.table(name)).join(done, "run_id", "left_semi")
        return df if after is None else df.where(F.col("run_id") > after)

    heads, slots = part("heads", snap), part("slots", snap)
    if snap is not None:
        heads = spark.read.parquet(f"{ledger.table('heads_snapshot')}/run_id={snap}") \
            .withColumn("run_id", F.lit(snap)).unionByName(heads)
        slots = spark.read.parquet(f"{ledger.table('slots_snapshot')}/run_id={snap}") \
            .withColumn("run_id", F.lit(snap)).unionByName(slots)
    return RunState(part("statements"), latest_heads(heads), latest_slots(slots), part("records"), heads, slots)


def touched_state(changes: dict[str, DataFrame], lookups: DataFrame, state: RunState) -> RunState:
    """The state with only the heads and slots that the run's new versions build on or look up."""
    if state.stored_heads is None:
        return state
    rr = changes["rr"]
    series = lookups.select(F.lit("lei").alias("kind"), F.col("lei").alias("series_key")) \
        .unionByName(changes["lei"].select(F.lit("lei").alias("kind"), F.col("LEI").alias("series_key"))) \
        .unionByName(rr.select(F.lit("rr").alias("kind"), ids.relationship_series_key().alias("series_key")))
    slots = changes["repex"].select(ids.exception_slot().alias("slot_key")) \
        .unionByName(rr.select(_slot_of_relationship().alias("slot_key")))
    # New versions build on the IDs of a head, never on its statement.
    heads = state.stored_heads.select("kind", "series_key", "head_id", "base_id", "voids", "run_id") \
        .join(keep(series.distinct()), ["kind", "series_key"], "left_semi")
    slots = state.stored_slots.join(keep(slots.distinct()), "slot_key", "left_semi")
    return replace(state, heads=keep(latest_heads(heads)), slots=keep(latest_slots(slots)))


def compact_state(spark: SparkSession, ledger: Ledger, run_id: int) -> None:
    """Write the state after ``run_id`` as a snapshot; later runs read it instead of older changes."""
    state = load_state(spark, ledger, run_id + 1)
    state.heads.write.mode("overwrite").parquet(f"{ledger.table('heads_snapshot')}/run_id={run_id}", compression=TABLE_CODEC)
    state.slots.write.mode("overwrite").parquet(f"{ledger.table('slots_snapshot')}/run_id={run_id}", compression=TABLE_CODEC)
    one_row(spark, run_id=F.lit(run_id)).write.mode("append").parquet(ledger.table("snapshots"))


# ---------------------------------------------------------------- changes


def file_changes(spark: SparkSession, data_dir: str, files: DataFrame) -> dict[str, DataFrame]:
    """Records of the given landed files per feed, with keys, arrival and validation rule."""
    return {feed: keyed_records(spark, data_dir, feed, files.where(F.col("feed") == feed))
            for feed in ("lei", "rr", "repex")}


def message_changes(decoded: DataFrame) -> dict[str, DataFrame]:
    """Records of decoded stream messages per feed; the producer sequence is the arrival order.

    ``decoded`` has ``seq``, ``kind`` and ``record`` (the mixed shape); the
    arrival struct has the file-based layout with the sequence in ``position``.
    """
    arrival = F.struct(F.lit(None).cast("timestamp").alias("published_at"),
                       F.lit(0).alias("feed_rank"), F.lit(0).alias("kind_rank"),
                       F.lit(0).cast("long").alias("file_id"), F.col("seq").alias("position"))
    cols = {"lei": ["LEI", "Entity", "Registration"],
            "rr": ["Relationship", "Registration", "Extension"],
            "repex": ["LEI", "ExceptionCategory", "ExceptionReason", "ExceptionReference", "ContentDate",
                      "Extension"]}
    out = {}
    for feed, names in cols.items():
        df = decoded.where(F.col("kind") == feed).select(
            F.lit(0).cast("long").alias("file_id"), F.col("seq").alias("position"),
            *[F.col("record").getField(n).alias(n) for n in names],
            F.lit(feed).alias("feed"), arrival.alias("arrival"))
        out[feed] = with_keys(with_rule(df, feed), feed)
    return out


def _address(name: str) -> Column:
    a = F.col(f"Entity.{name}")
    return F.when(a.isNotNull(), F.struct(*[a[c].alias(c) for c in ("FirstAddressLine", "City", "Country", "PostalCode")])) \
        .alias(name)


def _carried(feed: str) -> list[Column]:
    """The parts of a record that its statements are made of; the rest of it is not moved."""
    registration = F.struct(*[F.col(f"Registration.{c}").alias(c) for c in (
        "LastUpdateDate", "RegistrationStatus", "ValidationSources")]).alias("Registration")
    if feed == "lei":
        entity = F.struct("Entity.LegalName", "Entity.EntityCreationDate", "Entity.LegalJurisdiction",
                          "Entity.RegistrationAuthority", _address("LegalAddress"), _address("HeadquartersAddress"))
        return [F.col("LEI"), entity.alias("Entity"), registration]
    if feed == "rr":
        ends = [F.struct(F.col(f"Relationship.{c}.NodeID").alias("NodeID")).alias(c) for c in ("StartNode", "EndNode")]
        return [F.struct(*ends, "Relationship.RelationshipType").alias("Relationship"), registration,
                mapping.interest_start_date().alias("interest_start")]
    return [F.col(c) for c in ("LEI", "ExceptionCategory", "ExceptionReason", "ExceptionReference", "ContentDate")]


def _with_versions(df: DataFrame, feed: str) -> DataFrame:
    """The keys of kept versions, put together again from their parts: stored, they would take as much room as the rest."""
    return df.withColumn("feed", F.lit(feed)).withColumn("version_key", ids.version_key_for(feed)) \
        .withColumn("dedup_key", ids.dedup_key("version_key", "deleted_at"))


def run_changes(keyed: dict[str, DataFrame], state: RunState) -> dict[str, DataFrame]:
    """New valid versions per feed: first copy per key, not processed by an earlier run.

    ``row_id`` numbers the rows of a feed, so that what is found out about a version
    meets it again by a number instead of its long key.
    """
    out = {}
    for feed, df in keyed.items():
        valid = df.where(F.col("quarantine_rule").isNull() & F.col("dedup_key").isNotNull()) \
            .select("dedup_key", "deleted_at", "arrival", *_carried(feed))
        # Dealt out by key before they are compared: sorting the records of a whole input file at once would
        # spill them, and a version has at most as many copies as there are files.
        firsts = first_copies(valid.repartition("dedup_key"), ["dedup_key"]).drop("dedup_key")
        firsts = keep(firsts.withColumn("row_id", F.monotonically_increasing_id()))
        if state.records is not None:
            # The stored keys that the run meets again: few, while the stored keys are all of history.
            met = _with_versions(firsts, feed).select("dedup_key", "row_id")
            seen = keep(met.join(state.records.where(F.col("feed") == feed).select("dedup_key"), "dedup_key", "left_semi")
                        .select("row_id"))
            firsts = keep(firsts.join(seen, "row_id", "left_anti"))
        firsts = _with_versions(firsts, feed)
        out[feed] = firsts
    return out


def _prior_heads(state: RunState, kind: str) -> DataFrame | None:
    if state.heads is None:
        return None
    return state.heads.where(F.col("kind") == kind).select(
        "series_key", F.col("head_id").alias("p_head"), F.col("base_id").alias("p_base"),
        F.col("voids").alias("p_voids"))


def _chain(df: DataFrame, series: str, ends: Column, own_id: Column, role: str) -> DataFrame:
    """Head before and after each row of a replace/void chain, ordered by arrival within ``series``.

    A row voids the head (``is_void``) when ``ends`` holds and the series has
    a head before it; otherwise it is a statement with ID ``own_id``.
    ``p_head``, ``p_base`` and ``p_voids`` carry the stored head, the last
    non-void statement behind it and the number of voids since, or nulls.
    Long series are spread over tasks (:func:`running`).
    """
    rows = running(df.withColumn("_ends", ends).withColumn("_own", own_id), series,
                   {"_live": F.when(~F.col("_ends"), F.col("_own"))}, F.col("_own"), long=long_series(df, series))
    # Behind the head lies the last live version of the run, else the stored head, else the first
    # version, which is a statement even if it ends the series.
    behind, stored = F.col("_live"), F.col("p_head").isNotNull()
    base = F.when(behind.isNotNull(), behind["value"]).when(stored, F.col("p_base")).when(F.col("n") > 1, F.col("opening"))
    voids = F.when(behind.isNotNull(), F.col("n") - 1 - behind["n"]) \
        .when(stored, F.col("p_voids") + F.col("n") - 1).otherwise(F.col("n") - 2)
    rows = rows.withColumn("_base", base).withColumn("_voids", voids.cast("int")).sortWithinPartitions(series, "arrival")
    rows = rows.withColumn("head_before", ids.repeated_void_id("_base", "_voids", role))
    void = F.col("_ends") & F.col("head_before").isNotNull()
    return rows.select(
        *df.columns, void.alias("is_void"), "head_before",
        F.when(void, ids.statement_id("head_before", role)).otherwise(F.col("_own")).alias("head_after"),
        F.when(void, F.col("_base")).otherwise(F.col("_own")).alias("base_id"),
        F.when(void, F.col("_voids") + 1).otherwise(0).alias("voids"), "is_last")


def _with_prior(df: DataFrame, prior: DataFrame | None, on: str) -> DataFrame:
    if prior is None:
        null = F.lit(None).cast("string")
        return df.select("*", null.alias("p_head"), null.alias("p_base"),
                         F.lit(None).cast("int").alias("p_voids"))
    return df.join(prior.withColumnRenamed("series_key", on), on, "left")


# ---------------------------------------------------------------- entities


def version_entities(spark: SparkSession, data_dir: str, changes: DataFrame, state: RunState,
                     pub: Publication) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Entity statements and voids, the final head per LEI, and old→new head pairs."""
    retired = F.col("Registration.RegistrationStatus") == F.lit("RETIRED")
    steps = _chain(_with_prior(changes, _prior_heads(state, "lei"), "LEI"), "LEI", retired,
                   ids.statement_id("version_key", "entityStatement"), "voided")
    steps = df = _with_versions(keep(steps.drop(*REBUILT)), "lei")
    juris = read_table(spark, data_dir, "jurisdictions")
    df = jurisdiction_name(df.withColumn("legal_jurisdiction", F.col("Entity.LegalJurisdiction")), juris,
                          "legal_jurisdiction")
    live = bodies.entity_body(pub, F.col("head_after"), F.col("jurisdiction_name"), F.col("head_before"))
    void = bodies.party_void_body(pub, F.col("head_after"), F.col("head_before"),
                                  F.substring("Registration.LastUpdateDate", 1, 10),
                                  F.lit("entityStatement"), F.lit("registeredEntity"),
                                  mapping.entity_note())
    stmts = df.select(
        F.lit(0).alias("phase"), "arrival", F.lit(1).alias("ordinal"), F.lit("lei").alias("kind"),
        F.when(F.col("is_void"), 2).when(F.col("head_before").isNull(), 1).otherwise(3).alias("rule"),
        F.col("dedup_key").alias("record_key"), F.col("LEI").alias("series_key"),
        F.col("head_after").alias("statement_id"), F.lit("entityStatement").alias("statement_type"),
        "is_void", F.col("head_before").alias("replaces"),
        F.lit(None).cast("string").alias("subject_id"), F.lit(None).cast("string").alias("party_id"),
        F.lit(None).cast("boolean").alias("party_tracked"),
        F.when(F.col("is_void"), void).otherwise(live).alias("statement"))
    heads = steps.where("is_last").select(
        F.lit("lei").alias("kind"), F.col("LEI").alias("series_key"), F.col("head_after").alias("head_id"),
        "base_id", "voids", "is_void", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("subject_id", "string"), ("party_id", "string"), ("party_tracked", "boolean"),
            ("subject_lei", "string"), ("parent_lei", "string"))],
        F.lit(None).cast(bodies.statement_schema()).alias("statement"))
    events = steps.select("LEI", "arrival", "head_before", "head_after")
    return stmts, heads, events


def head_moves(entity_events: DataFrame) -> DataFrame:
    """Old entity head → final head of the run, for every head an LEI left during the run."""
    final = entity_events.groupBy("LEI").agg(F.max_by("head_after", "arrival").alias("new_id"))
    olds = entity_events.where(F.col("head_before").isNotNull()).select("LEI", F.col("head_before").alias("old_id"))
    return olds.join(final, "LEI").where(F.col("old_id") != F.col("new_id")).select("old_id", "new_id").distinct()


# ---------------------------------------------------------------- endpoints


def resolve_endpoints(lookups: DataFrame, entity_events: DataFrame, state: RunState) -> DataFrame:
    """As-of join: ``end, row_id, lei, arrival`` → the entity head at that arrival.

    Heads of the run and lookups form one series per LEI, in which each lookup
    takes the latest head before it; a parent with very many children is spread
    over tasks.  An LEI unchanged in the run takes its stored head; an unknown LEI
    the ID of the bare LEI.  ``moved_to`` is the head that the run leaves, if the
    entity moved on from the one found.
    """
    heads = entity_events.select(F.lit(None).cast("string").alias("end"), F.col("LEI").alias("lei"), "arrival", "head_after")
    series = heads.unionByName(lookups, allowMissingColumns=True)
    out = running(series, "lei", {"head": F.col("head_after")}, long=long_series(series, "lei"),
                  closing=F.col("head_after")) \
        .where(F.col("end").isNotNull()).select("end", "row_id", "lei", F.col("head")["value"].alias("run_head"), "closing")
    prior = _prior_heads(state, "lei")
    if prior is not None:
        out = out.join(prior.select(F.col("series_key").alias("lei"), "p_head"), "lei", "left")
    else:
        out = out.withColumn("p_head", F.lit(None).cast("string"))
    found = F.coalesce("run_head", "p_head")
    return out.select("end", "row_id", F.coalesce(found, ids.statement_id("lei", "entityStatement")).alias("resolved_id"),
                      F.when(found != F.col("closing"), F.col("closing")).alias("moved_to"))


def resolved_ends(relationships: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``lookup_id, lei, resolved_id`` per end of a run's records: child (s|), parent (p|), exception entity (x|)."""
    def end(mark: str, lei: str, found: str) -> Column:
        return F.struct(F.concat(F.lit(mark), "dedup_key").alias("lookup_id"), F.col(lei).alias("lei"),
                        F.col(found).alias("resolved_id"))

    return relationships.select(F.inline(F.array(
        end("s|", "Relationship.StartNode.NodeID", "subject_id"), end("p|", "Relationship.EndNode.NodeID", "party_id")))) \
        .unionByName(exceptions.select(F.inline(F.array(end("x|", "LEI", "subject_id")))))


# ---------------------------------------------------------------- relationships


def version_relationships(changes: DataFrame, resolved: DataFrame, state: RunState) -> DataFrame:
    """Relationship versions with their place in the replace/void chain of their series and both ends resolved."""
    df = changes.withColumn("series_key", ids.relationship_series_key())
    ends = F.col("deleted_at").isNotNull() | (F.col("Registration.RegistrationStatus") == F.lit("RETIRED"))
    steps = _chain(_with_prior(df, _prior_heads(state, "rr"), "series_key"), "series_key", ends,
                   ids.statement_id("version_key", OOC), "voided_" + OOC)
    both = resolved.where(F.col("end") != "x").repartition("row_id").groupBy("row_id").agg(
        *[F.max(F.when(F.col("end") == end, F.col(found))).alias(name) for end, found, name in (
            ("s", "resolved_id", "subject_id"), ("p", "resolved_id", "party_id"),
            ("s", "moved_to", "subject_moved_to"), ("p", "moved_to", "party_moved_to"))])
    rows = keep(steps.drop(*REBUILT).join(both, "row_id", "left"))
    return _with_versions(rows, "rr").withColumn("series_key", ids.relationship_series_key())


def relationship_statements(df: DataFrame, pub: Publication) -> DataFrame:
    """Edges, their replacements and voids."""
    tracked = F.col("Registration.RegistrationStatus") == F.lit("PUBLISHED")
    deleted = F.col("deleted_at").isNotNull()
    void_notes = [F.when(deleted, F.lit(mapping.DELETED_NOTE)).otherwise(F.lit(mapping.RETIRED_NOTE)),
                  mapping.relationship_note()]
    void_date = F.when(deleted, F.substring("deleted_at", 1, 10)) \
        .otherwise(F.substring("Registration.LastUpdateDate", 1, 10))
    live = _edge(pub)
    void = bodies.edge_void_body(pub, F.col("head_after"), F.col("head_before"), void_date, void_notes)
    return df.select(
        F.lit(0).alias("phase"), "arrival", F.lit(2).alias("ordinal"), F.lit("rr").alias("kind"),
        F.when(F.col("is_void") & deleted, 5).when(F.col("is_void"), 6)
        .when(F.col("head_before").isNull(), 4).otherwise(7).alias("rule"),
        F.col("dedup_key").alias("record_key"), "series_key", F.col("head_after").alias("statement_id"),
        F.lit(OOC).alias("statement_type"), "is_void", F.col("head_before").alias("replaces"),
        F.when(~F.col("is_void"), F.col("subject_id")).otherwise(F.lit("")).alias("subject_id"),
        F.when(~F.col("is_void"), F.col("party_id")).otherwise(F.lit("")).alias("party_id"),
        (~F.col("is_void") & tracked).alias("party_tracked"),
        F.when(F.col("is_void"), void).otherwise(live).alias("statement"))


def _edge(pub: Publication) -> Column:
    return bodies.edge_body(pub, F.col("head_after"), F.col("subject_id"), F.col("party_id"), F.col("head_before"),
                            F.col("interest_start"))


def relationship_heads(df: DataFrame, pub: Publication, *more: str) -> DataFrame:
    """The final head per series, with the statement of a live one and the columns ``more``."""
    tracked = F.col("Registration.RegistrationStatus") == F.lit("PUBLISHED")
    return df.where("is_last").select(
        F.lit("rr").alias("kind"), "series_key", F.col("head_after").alias("head_id"), "base_id", "voids",
        "is_void", F.when(~F.col("is_void"), F.col("subject_id")).alias("subject_id"),
        F.when(~F.col("is_void"), F.col("party_id")).alias("party_id"),
        (~F.col("is_void") & tracked).alias("party_tracked"),
        F.col("Relationship.StartNode.NodeID").alias("subject_lei"),
        F.col("Relationship.EndNode.NodeID").alias("parent_lei"),
        F.when(~F.col("is_void"), _without_ids(_edge(pub))).alias("statement"), *more)


def _without_ids(edge: Column) -> Column:
    """A head's statement as the heads table keeps it: the IDs stand in columns beside it, and a re-issue sets them anew."""
    null = F.lit(None).cast("string")
    return edge.withField("statementID", null).withField("subject", F.struct(null.alias("describedByEntityStatement"))) \
        .withField("interestedParty.describedByEntityStatement", null) \
        .withField("replacesStatements", F.lit(None).cast("array<string>"))


# ---------------------------------------------------------------- exceptions


def _arrival_flat(col: str = "arrival") -> list[Column]:
    a = F.col(col)
    return [a.published_at.alias("a_pub"), a.feed_rank.alias("a_feed"), a.kind_rank.alias("a_kind"),
            a.file_id.alias("a_file"), a.position.alias("a_pos")]


def version_exceptions(spark: SparkSession, repex: DataFrame, rr: DataFrame, state: RunState,
                       pub: Publication) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exception parties, edges and voids from each slot's timeline; final slot states; what was withheld."""
    family = reason_family()
    known = repex.where(F.col("ExceptionCategory").isin(*EXCEPTION_CATEGORIES) & family.isNotNull())
    x = known.select(
        ids.exception_slot().alias("slot_key"), F.lit("repex").alias("kind"), *_arrival_flat(),
        F.col("dedup_key").alias("record_key"), "version_key", F.col("ExceptionReason").alias("reason"),
        F.col("ExceptionReference").alias("reference"), "deleted_at",
        party_statement_type(family).alias("party_statement_type"), F.col("ContentDate").alias("content_date"), "subject_id",
        F.lit(None).cast("string").alias("state"))
    r = rr.select(_slot_of_relationship().alias("slot_key"),
                  F.lit("rr").alias("kind"), *_arrival_flat(), F.col("dedup_key").alias("record_key")) \
        .where(F.col("slot_key").isNotNull())
    touched = x.select("slot_key")
    prior = None
    if state.slots is not None:
        prior = state.slots.select("slot_key", "state")
        active = prior.where(F.get_json_object("state", "$.slot.ooc_id").isNotNull()).select("slot_key")
        touched = touched.unionByName(active)
    r = r.join(touched.distinct(), "slot_key", "left_semi")
    null = F.lit(None).cast("string")
    events = x.unionByName(r.select("*", *[null.alias(c) for c in (
        "version_key", "reason", "reference", "deleted_at", "party_statement_type", "content_date", "subject_id", "state")]))
    if prior is not None:
        p = prior.join(events.select("slot_key").distinct(), "slot_key", "left_semi")
        events = events.unionByName(p.select(
            "slot_key", F.lit("state").alias("kind"), *[F.lit(None).cast(t).alias(c) for c, t in (
                ("a_pub", "timestamp"), ("a_feed", "int"), ("a_kind", "int"), ("a_file", "long"),
                ("a_pos", "long"), ("record_key", "string"), ("version_key", "string"), ("reason", "string"),
                ("reference", "string"), ("deleted_at", "string"), ("party_statement_type", "string"),
                ("content_date", "string"), ("subject_id", "string"))],
            "state"))
    sorted_events = events.repartition("slot_key").sortWithinPartitions("slot_key")
    emitted = keep(sorted_events.mapInPandas(slot_folder(pub.run_date), EMISSION_SCHEMA))
    new_slots = emitted.where(F.col("action") == "state").select("slot_key", "state")
    withheld = emitted.where(F.col("action").isin(*WITHHELD)).select(
        "target_id", F.col("action").alias("decision"), "statement_id", "rule", "record_key")
    em = emitted.where(~F.col("action").isin("state", *WITHHELD)).withColumn(
        "arrival", F.struct(F.col("a_pub").alias("published_at"), F.col("a_feed").alias("feed_rank"),
                            F.col("a_kind").alias("kind_rank"), F.col("a_file").alias("file_id"),
                            F.col("a_pos").alias("position")))
    em = em.withColumn("family", reason_family("reason"))
    slot = F.col("slot_key")
    category = F.coalesce(*[F.when(slot.endswith(f"_{c}"), F.lit(c)) for c in EXCEPTION_CATEGORIES])
    lei = F.substring(slot, F.lit(1), F.length(slot) - F.length(category) - 1)
    is_person = F.col("family").isin(*PERSON_FAMILIES)
    action = F.col("action")
    note = (F.when(action == "void_party_replaced", mapping.exception_replaced_note(F.col("reason"), lei))
            .when(action == "void_party_changed", mapping.exception_changed_note(F.col("reason"), lei))
            .otherwise(mapping.exception_deleted_note(F.col("reason"), lei)))
    body = (F.when(action == "party", bodies.exception_party_body(
                pub, F.col("statement_id"), F.col("family"), is_person, F.col("reason"),
                F.col("reference"), lei, F.col("content_date")))
            .when(action == "edge", bodies.exception_edge_body(
                pub, F.col("statement_id"), F.col("subject_id"), _party_of_edge(), is_person,
                category, F.col("reason"), lei, F.col("content_date"), F.col("target_id")))
            .when(action == "void_edge_deleted", bodies.edge_void_body(
                pub, F.col("statement_id"), F.col("target_id"), F.col("void_date"), [note]))
            .otherwise(bodies.party_void_body(
                pub, F.col("statement_id"), F.col("target_id"), F.col("void_date"), F.col("statement_type"),
                F.lit("unknownEntity"), note)))
    series = F.concat(F.col("slot_key"), F.lit("_"), F.col("reason"),
                      F.when(action.isin("edge", "void_edge_deleted"), F.lit("_ownership"))
                      .otherwise(F.lit("_entity")))
    stmts = em.select(
        F.lit(0).alias("phase"), "arrival", "ordinal",
        F.when(action == "void_party_replaced", F.lit("rr")).otherwise(F.lit("repex")).alias("kind"),
        "rule", "record_key", series.alias("series_key"), "statement_id", "statement_type",
        action.startswith("void").alias("is_void"), F.col("target_id").alias("replaces"),
        F.when(action == "edge", F.col("subject_id")).alias("subject_id"),
        F.when(action == "edge", _party_of_edge()).alias("party_id"),
        F.lit(False).alias("party_tracked"), body.alias("statement"))
    return stmts, new_slots, withheld


def _slot_of_relationship() -> Column:
    """The exception slot that a consolidation relationship fills; null for other relationships."""
    return F.concat(F.col("Relationship.StartNode.NodeID"), F.lit("_"), mapping.parent_category())


def _party_of_edge() -> Column:
    """The placeholder party of an exception edge: the party statement of the same version.

    Only deletions have a record key that differs from their version key, and they make no edge.
    """
    return ids.statement_id("record_key", party_statement_type(F.col("family")))


# ---------------------------------------------------------------- re-issue


def tracked_ends(live_heads: DataFrame) -> DataFrame:
    """Flat reference index: one row per live edge and tracked endpoint (entity statement ID)."""
    ends = live_heads.select("series_key", "head_id", F.explode(F.array(
        F.struct(F.col("subject_id").alias("entity_id"), F.lit("subject").alias("end")),
        F.when(F.col("party_tracked"), F.struct(F.col("party_id").alias("entity_id"),
                                               F.lit("party").alias("end"))))).alias("e"))
    return ends.where(F.col("e").isNotNull() & F.col("e.entity_id").isNotNull()) \
        .select("series_key", "head_id", "e.entity_id", "e.end")


def affected_edges(moves: DataFrame, live_heads: DataFrame) -> DataFrame:
    """Live edges with a tracked endpoint whose entity head moved in the run, one row per endpoint."""
    return tracked_ends(live_heads).join(moves.withColumnRenamed("old_id", "entity_id"), "entity_id") \
        .select("series_key", "head_id", "end", "entity_id", "new_id")


def pending_rewrites(affected: DataFrame) -> DataFrame:
    """Per affected edge, one map of old to new endpoint IDs, so two moved ends give one re-issue."""
    return affected.groupBy("series_key", "head_id").agg(
        F.map_from_entries(F.collect_set(F.struct("entity_id", "new_id"))).alias("rewrites"))


def moved_ends() -> Column:
    """Whether the live edge of a series' last version has a tracked endpoint that moved later in the run."""
    tracked = F.col("Registration.RegistrationStatus") == F.lit("PUBLISHED")
    moved = F.col("subject_moved_to").isNotNull() | (tracked & F.col("party_moved_to").isNotNull())
    return F.coalesce(~F.col("is_void") & F.col("head_after").isNotNull() & moved, F.lit(False))


def rewritten_ends(edges: DataFrame) -> DataFrame:
    """The new endpoints of stored edges, from their :func:`pending_rewrites`."""
    def end(name: str) -> Column:
        return F.coalesce(F.try_element_at("rewrites", F.col(name)), F.col(name))

    return edges.withColumn("new_subject", end("subject_id")).withColumn(
        "new_party", F.when(F.col("party_tracked"), end("party_id")).otherwise(F.col("party_id"))).drop("rewrites")


def reissue_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Live edges whose tracked endpoint moved get new endpoints, a new ID and a link to themselves.

    ``edges`` are heads with ``new_subject`` and ``new_party``.  The re-issued edge copies the
    head edge's statement, which the heads table keeps, so the log itself is never scanned for it.
    """
    edges = edges.withColumn("new_id", ids.reissued_edge_id("series_key", "new_subject", "new_party"))
    stmt = (F.col("statement")
            .withField("statementID", F.col("new_id"))
            .withField("subject", F.struct(F.col("new_subject").alias("describedByEntityStatement")))
            .withField("interestedParty.describedByEntityStatement", F.col("new_party"))
            .withField("replacesStatements", F.array(F.col("head_id"))))
    stmts = edges.select(
        F.lit(1).alias("phase"), F.lit(None).cast(_ARRIVAL).alias("arrival"), F.lit(0).alias("ordinal"),
        F.lit("rr").alias("kind"), F.lit(13).alias("rule"), F.lit(None).cast("string").alias("record_key"),
        "series_key", F.col("new_id").alias("statement_id"), F.lit(OOC).alias("statement_type"),
        F.lit(False).alias("is_void"), F.col("head_id").alias("replaces"),
        F.col("new_subject").alias("subject_id"), F.col("new_party").alias("party_id"),
        F.lit(True).alias("party_tracked"), stmt.alias("statement"))
    heads = edges.select(
        F.lit("rr").alias("kind"), "series_key", F.col("new_id").alias("head_id"),
        F.col("new_id").alias("base_id"), F.lit(0).alias("voids"), F.lit(False).alias("is_void"),
        F.col("new_subject").alias("subject_id"), F.col("new_party").alias("party_id"),
        F.lit(True).alias("party_tracked"), "subject_lei", "parent_lei", "statement")
    return stmts, heads


_ARRIVAL = ("struct<published_at:timestamp,feed_rank:int,kind_rank:int,file_id:bigint,position:bigint>")


# ---------------------------------------------------------------- one run


def _lookups(rr: DataFrame, repex: DataFrame) -> DataFrame:
    """Endpoint LEIs to resolve, by row: relationship child (s) and parent (p), exception entity (x)."""
    def end(df: DataFrame, mark: str, lei: str) -> DataFrame:
        return df.select(F.lit(mark).alias("end"), "row_id", F.col(lei).alias("lei"), "arrival")

    return end(rr, "s", "Relationship.StartNode.NodeID").unionByName(end(rr, "p", "Relationship.EndNode.NodeID")) \
        .unionByName(end(repex, "x", "LEI"))


def plan_run(spark: SparkSession, data_dir: str, keyed: dict[str, DataFrame], state: RunState,
             pub: Publication) -> dict[str, DataFrame]:
    """The statements, changed heads, changed slots and processed keys of one run (not yet written).

    ``keyed`` holds the run's records per feed (from files or from messages);
    ``data_dir`` supplies the jurisdiction code list.
    """
    ch = run_changes(keyed, state)
    lookups = _lookups(ch["rr"], ch["repex"])
    stored, state = state.stored_heads, touched_state(ch, lookups, state)
    ent_stmts, ent_heads, ent_events = version_entities(spark, data_dir, ch["lei"], state, pub)
    resolved = keep(resolve_endpoints(lookups, ent_events, state))
    rr = version_relationships(ch["rr"], resolved, state)
    repex = keep(ch["repex"].join(resolved.where(F.col("end") == "x").select(
        "row_id", F.col("resolved_id").alias("subject_id")), "row_id", "left"))
    ex_stmts, new_slots, withheld = version_exceptions(spark, repex, ch["rr"], state, pub)
    moves = head_moves(ent_events)
    alive = ~F.col("is_void") & F.col("head_id").isNotNull()
    # Edges of the run know from their lookups whether an end moved on, so they meet no other table again.
    last = rr.where("is_last")
    live = relationship_heads(last, pub).drop("statement")
    party = F.when(F.col("party_tracked"), F.coalesce("party_moved_to", "party_id")).otherwise(F.col("party_id"))
    edges = relationship_heads(last.where(moved_ends()), pub, "subject_moved_to", "party_moved_to") \
        .withColumn("new_subject", F.coalesce("subject_moved_to", "subject_id")).withColumn("new_party", party) \
        .drop("subject_moved_to", "party_moved_to")
    if stored is not None:
        # Only stored edges that ever had an end among the moved heads can be re-issued.  Their series are found
        # from the ends alone; then they are dealt out once, with their statements, to pick the latest of each.
        moves, stored = keep(moves), stored.where(F.col("kind") == "rr").drop("kind")
        hit = keep(tracked_ends(stored).join(moves.select(F.col("old_id").alias("entity_id")), "entity_id", "left_semi")
                   .select("series_key").distinct().join(rr.select("series_key"), "series_key", "left_anti"))
        candidates = keep(stored.join(hit, "series_key", "left_semi").groupBy("series_key").agg(F.max_by(F.struct(
            *[c for c in stored.columns if c != "series_key"]), "run_id").alias("h"))
            .select(F.lit("rr").alias("kind"), "series_key", "h.*"))
        old = pending_rewrites(affected_edges(moves, candidates.where(alive)))
        edges = edges.unionByName(keep(rewritten_ends(candidates.join(old, ["series_key", "head_id"])).select(*edges.columns)))
        live = candidates.select(*live.columns).unionByName(live)
    live = live.where(alive)
    re_stmts, re_heads = reissue_edges(edges)
    unmoved = last.where(~moved_ends())
    heads = (ent_heads.select(*HEAD_COLUMNS)
             .unionByName(relationship_heads(unmoved, pub).select(*HEAD_COLUMNS))
             .unionByName(re_heads.select(*HEAD_COLUMNS)))
    stmt_cols = [c for c in LOG_COLUMNS if c != "run_id"]
    statements = (ent_stmts.select(*stmt_cols).unionByName(relationship_statements(rr, pub).select(*stmt_cols))
                  .unionByName(ex_stmts.select(*stmt_cols)).unionByName(re_stmts.select(*stmt_cols)))
    records = reduce(DataFrame.unionByName, [df.select("feed", "dedup_key", "version_key") for df in ch.values()])
    return {"statements": statements, "heads": heads, "slots": new_slots, "records": records,
            "resolved": resolved_ends(rr, repex), "moves": moves, "live_edges": live, "quarantine": rejected(keyed),
            "withheld": withheld}


def rejected(keyed: dict[str, DataFrame]) -> DataFrame:
    """Records that take no part in a run, with the validation rule that they break."""
    return reduce(DataFrame.unionByName, [
        df.where(F.col("quarantine_rule").isNotNull() | F.col("dedup_key").isNull()).select(
            "feed", "file_id", "position", F.coalesce("quarantine_rule", F.lit("no_key")).alias("rule"))
        for df in keyed.values()])


def run_transform(spark: SparkSession, data_dir: str, files: DataFrame, ledger: Ledger, run_id: int,
                  pub: Publication, compact_every: int = 8) -> DataFrame:
    """One run over the records of the landed ``files``; see :func:`commit_run`."""
    return commit_run(spark, data_dir, file_changes(spark, data_dir, files), ledger, run_id, pub,
                      compact_every)


def commit_run(spark: SparkSession, data_dir: str, keyed: dict[str, DataFrame], ledger: Ledger,
               run_id: int, pub: Publication, compact_every: int = 8) -> DataFrame:
    """Plan, write and commit run ``run_id``; returns the run's statements as written."""
    state = load_state(spark, ledger, run_id)
    return write_run(spark, plan_run(spark, data_dir, keyed, state, pub), ledger, run_id, pub, compact_every)


def write_run(spark: SparkSession, parts: dict[str, DataFrame], ledger: Ledger, run_id: int, pub: Publication,
              compact_every: int = 8) -> DataFrame:
    """Write and commit a planned run; returns its statements as written.

    Each table is written to its ``run_id=N`` partition with overwrite, and the
    run is recorded last, so a retry after a failure rewrites the same run and
    later runs never read a half-written one.  Every ``compact_every`` runs the
    state is snapshotted after the commit.
    """
    for name in ("quarantine", "withheld", "resolved", "records", "slots", "heads", "statements"):
        parts[name].write.mode("overwrite").parquet(f"{ledger.table(name)}/run_id={run_id}", compression=TABLE_CODEC)
    one_row(spark, run_id=F.lit(run_id), run_date=F.lit(pub.run_date).cast("string")).write.mode("append").parquet(ledger.runs)
    if compact_every and run_id % compact_every == 0:
        compact_state(spark, ledger, run_id)
    return spark.read.parquet(ledger.table("statements")).where(F.col("run_id") == run_id)


def run_files(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Two runs over the landed files: the full publications, then every later file."""
    files = publications(spark, data_dir)
    return [files.where(F.col("file_kind") == "full"), files.where(F.col("file_kind") != "full")]


def log_view(log: DataFrame) -> DataFrame:
    """The statement log as flat columns, the statement itself as JSON text."""
    return log.select(
        "run_id", "phase", F.col("arrival.published_at").alias("published_at"),
        F.col("arrival.file_id").alias("file_id"), F.col("arrival.position").alias("position"),
        "ordinal", "kind", "rule", "record_key", "series_key", "statement_id", "statement_type",
        F.col("statement.statementDate").alias("statement_date"), "is_void", "replaces",
        "subject_id", "party_id", F.to_json("statement").alias("statement_json"))
