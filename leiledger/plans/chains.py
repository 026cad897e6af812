"""Record processing as a chain of steps: exception records to their statements.

The chain cleans each exception record (its file's ContentDate, an empty
Extension removed) and turns it into zero or two statements: the placeholder
party and the edge for a reason of a known family, nothing otherwise.  When
the exceptions of a company and category have ended, the parties that a later
exception with another reason replaced are voided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.functions import ids
from leiledger.operators.chain import explode_step, python_step, run_chain
from leiledger.plans.statements import party_statement_type, reason_family
from leiledger.schemas import EXCEPTION_CATEGORIES, FILE_KIND_RANK, OOC
from leiledger.sources.tables import rank_of, read_table


def drop_empty_extension(df: DataFrame) -> DataFrame:
    keep = F.col("Extension").isNotNull() & F.col("Extension.Deletion").isNotNull()
    return df.withColumn("Extension", F.when(keep, F.col("Extension")))


def exception_outputs():
    family = reason_family()
    known = F.col("ExceptionCategory").isin(*EXCEPTION_CATEGORIES) & family.isNotNull()
    key = ids.exception_version_key()
    kind = party_statement_type(family)
    party = F.struct(F.lit(0).alias("ordinal"), ids.statement_id(key, kind).alias("statement_id"),
                     kind.alias("statement_type"))
    edge = F.struct(F.lit(1).alias("ordinal"), ids.statement_id(key, OOC).alias("statement_id"),
                    F.lit(OOC).alias("statement_type"))
    return F.when(known & key.isNotNull(), F.array(party, edge)).otherwise(F.array().cast(
        "array<struct<ordinal:int,statement_id:string,statement_type:string>>"))


STATEMENT = ["file_id", "position", "ordinal", "statement_id", "statement_type"]


class ReplacedParties:
    """Passes statements on and voids, at the end, each party that another reason replaced.

    Copies of a record delivered again change nothing.  Only IDs of one company's
    exceptions in one category are kept.
    """

    def __init__(self):
        self.seen, self.current, self.replaced = set(), None, []

    def eval(self, row):
        yield tuple(row[c] for c in STATEMENT)
        if row["ordinal"] == 0 and row["statement_id"] not in self.seen:
            self.seen.add(row["statement_id"])
            if self.current is not None and self.current["ExceptionReason"] != row["ExceptionReason"]:
                self.replaced.append(self.current)
            self.current = row

    def terminate(self):
        for row in self.replaced:
            yield row["file_id"], row["position"], 2, ids.sid(row["statement_id"], "voided"), row["statement_type"]


def processor_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exception record through the chain: one row per emitted statement, voids (``ordinal`` 2) included."""
    recs = read_table(spark, data_dir, "repex_records")
    files = read_table(spark, data_dir, "register_files").select(
        "file_id", F.col("content_date").alias("ContentDate"), "published_at",
        rank_of(F.col("file_kind"), FILE_KIND_RANK).alias("kind_rank"))

    def with_content_date(df: DataFrame) -> DataFrame:
        return df.join(files, "file_id", "left")

    slot, arrival = ["LEI", "ExceptionCategory"], ["published_at", "kind_rank", "file_id", "position"]
    steps = [with_content_date, drop_empty_extension,
             explode_step(exception_outputs, [*slot, "ExceptionReason", *arrival]),
             python_step(ReplacedParties, "file_id long, position long, ordinal int, statement_id string, "
                                          "statement_type string", slot, [*arrival, "ordinal"])]
    return run_chain(recs, steps)
