"""Reading the records of some of the published files."""

from __future__ import annotations

from pyspark.sql import functions as F

from leiledger.sources.tables import feed_records, publications


def test_records_of_some_files_are_read_by_their_range(spark, tmp_path):
    spark.range(1, 6).selectExpr(
        "id file_id", "'lei' feed", "'full' file_kind", "timestamp_seconds(id) published_at", "timestamp_seconds(id) landed_at",
        "'' file_path", "'2024-01-01' content_date", "'' file_content", "2L record_count").write.parquet(f"{tmp_path}/register_files.parquet")
    spark.range(2, 14).selectExpr("id div 2 file_id", "id % 2 position", "concat('L', id) LEI") \
        .write.parquet(f"{tmp_path}/lei_records.parquet")
    files = publications(spark, str(tmp_path))

    def read(ids: list[int]):
        return feed_records(spark, str(tmp_path), "lei", files.where(F.col("file_id").isin(ids)))

    assert sorted(r.LEI for r in read([2, 4]).collect()) == ["L4", "L5", "L8", "L9"]
    assert read([]).count() == 0
    plan = read([2, 4])._jdf.queryExecution().optimizedPlan().toString()
    assert "file_id" in plan and "scalar-subquery" in plan
