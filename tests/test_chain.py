"""Processor chains: steps turn one record into zero or more, the end-of-input step adds rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from leiledger.functions.ids import sid
from leiledger.operators.chain import explode_step, python_step, run_chain
from leiledger.plans import chains, statements


def test_chain_with_end_of_input_step(spark):
    records = spark.createDataFrame([(1, 0), (2, 3), (3, 1)], "id int, copies int")

    def outputs():
        return F.transform(F.sequence(F.lit(1), F.col("copies")), lambda i: F.struct(i.alias("n")))

    def drop_empty(df):
        return df.where(F.col("copies") > 0)

    def finish(df):
        return df.groupBy("id").agg(F.max("n").alias("n")).select(F.col("id"), (-F.col("n")).alias("n"))

    out = run_chain(records, [drop_empty, explode_step(outputs, ["id"])], finish)
    got = sorted((r.id, r.n) for r in out.collect())
    assert got == [(2, -3), (2, 1), (2, 2), (2, 3), (3, -1), (3, 1)]


def test_exception_chain_emits_pairs_for_known_families(spark, sf_dir):
    out = chains.processor_chain(spark, sf_dir)
    assert out.where("ordinal = 2").count() > 0
    per_record = out.where("ordinal < 2").groupBy("file_id", "position").agg(F.count(F.lit(1)).alias("n"),
                                                        F.collect_set("ordinal").alias("ordinals"))
    assert per_record.where("n <> 2").count() == 0
    assert per_record.where("size(ordinals) <> 2").count() == 0


def test_parties_of_another_reason_are_voided_when_the_input_ends(spark):
    # Made-up statements for the test: the first party comes twice, then a party of another reason.
    rows = [("a", "R1", 1, 0, "p1"), ("a", "R1", 1, 1, "e1"), ("a", "R2", 2, 0, "p2"), ("a", "R1", 3, 0, "p1"),
            ("b", "R1", 1, 0, "p3"), ("b", "R1", 2, 0, "p4")]
    records = spark.createDataFrame(rows, "slot string, ExceptionReason string, position long, ordinal int, statement_id string") \
        .selectExpr("*", "1L file_id", "'entityStatement' statement_type")
    step = python_step(chains.ReplacedParties, "file_id long, position long, ordinal int, statement_id string, "
                                               "statement_type string", ["slot"], ["position", "ordinal"])
    got = run_chain(records, [step]).collect()
    assert [(r.position, r.statement_id) for r in got if r.ordinal == 2] == [(1, sid("p1", "voided"))]
    assert sorted(r.statement_id for r in got if r.ordinal < 2) == sorted(r[4] for r in rows)


def test_chain_ids_are_those_of_the_exception_statements(spark, sf_dir):
    out = chains.processor_chain(spark, sf_dir).select("statement_id").distinct()
    # The statements leave out records that fail validation.
    made = statements.exception_statements(spark, sf_dir).select("statement_id").distinct()
    assert made.count() > 0 and made.join(out, "statement_id", "left_anti").count() == 0
