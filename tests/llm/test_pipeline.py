"""Every stage of the corpus pipeline on a small table with planted cases."""

from __future__ import annotations

import corpus_pipeline
from .conftest import prose


def test_stages_keep_clean_documents_and_drop_planted_ones(spark, table, tmp_path):
    item, passage = prose(900, 40), prose(901, 80)
    clean = [prose(i, 150) for i in range(30)]
    texts = [*clean, clean[0], "123 456", None, prose(50, 100) + " " + item, prose(51) + " " + passage, prose(52) + " " + passage]
    docs = table(texts, langs=["x"] * len(texts), ids=[*range(len(texts) - 1), None])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[:5] == columns, name
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name == "decontamination":
            left = {r.text for r in docs.collect()}
            assert set(clean) <= left and not any(item in t or passage in t for t in left)
            assert len(left) == docs.count() == 32
    assert docs.count() > 0


def test_empty_table_passes_all_stages(spark, table, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(["a"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0


def test_documents_without_any_language_label_stay(spark, table, tmp_path):
    docs = table([prose(1), "żółw", "文", "123 456", "", None])
    assert {r.text for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {prose(1), "żółw", "文"}


def test_columns_of_any_name_pass_all_stages(spark, table, tmp_path):
    passage = prose(901, 80)
    texts = [*(prose(i, 100) for i in range(20)), prose(51) + " " + passage, prose(52) + " " + passage]
    names = ["score", "lang_pred", "_text", "_key", "removed", "kept", "key", "size", "place", "copies", "target", "source_size",
             "hits", "words", "_others", "a.b", "copy"]
    docs = table(texts, langs=["x"] * len(texts)).drop("n_chars").selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in names])
    spark.createDataFrame([(1, prose(900, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    rows = docs.collect()
    assert {r.doc_id for r in rows} <= set(range(len(texts))) and rows
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names[:-1]) and all(r.copy in (1, 2) for r in rows)
