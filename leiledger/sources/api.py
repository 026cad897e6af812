"""Records from numbered JSON pages of a paged register API, as fetched pages landed in a table.

A request (``request_url`` without a page number) is read from page 1 upward
and stops at the first page with no records.  A page whose status is not 200
or whose body is not JSON fails the whole request: it yields no records and
is reported with its status.  A body holds its records as an array under
``data``, as a bare array, or as one object under ``data``.  When a page was
fetched more than once, its latest fetch counts.

Everything is grouped per request with aggregates and joins, never a window,
so a request with very many pages is split across tasks like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leiledger.session import new_output_dir, written_once
from leiledger.sources.messages import json_value_kind
from leiledger.sources.tables import read_table


def page_records(body="body") -> Column:
    """The record objects of a page body as JSON texts; null when the body is not JSON."""
    b = F.col(body) if isinstance(body, str) else body
    kind = json_value_kind(b)
    as_array = F.from_json(b, "array<string>")
    data = F.get_json_object(b, "$.data")
    data_array = F.from_json(data, "array<string>")
    data_object = F.when(F.json_object_keys(data).isNotNull(), F.array(data))
    return (F.when(kind == "OBJECT", F.coalesce(data_array, data_object, F.array().cast("array<string>")))
            .when(kind == "ARRAY", as_array))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per (request_url, page): the latest fetch, ties to the greater status, then the greater body text."""
    last = F.max(F.struct("fetched_at", "http_status", "body"))
    return pages.groupBy("request_url", "page").agg(last.alias("f")) \
        .select("request_url", "page", "f.http_status", "f.body")


def read_requests(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pages that are read for their records, and the requests that failed.

    Returns ``(read, failed)``: ``read`` has ``request_url, page, records`` for
    every page before the stopping point of a request that did not fail;
    ``failed`` has ``request_url, page, http_status`` of the first failing page.
    The parsed pages are written once below the shared folder, as finding each
    request's end reads their page numbers several times and their records once.
    """
    records = F.col("records")
    pages = written_once(latest_fetches(pages).select("request_url", "page", "http_status", page_records().alias("records")) \
        .withColumn("error", F.coalesce(F.col("http_status") != 200, F.lit(True)) | records.isNull()) \
        .withColumn("empty", ~F.col("error") & (F.size(records) == 0)), "parsed_pages")
    present = pages.select("request_url", "page")
    # The first page number missing from a request: reading cannot go past it.
    successors = present.select("request_url", (F.col("page") + 1).alias("page"))
    firsts = present.select("request_url").distinct().select("request_url", F.lit(1).cast("long").alias("page"))
    gaps = successors.unionByName(firsts).join(present, ["request_url", "page"], "left_anti") \
        .groupBy("request_url").agg(F.min("page").alias("gap"))
    marks = pages.groupBy("request_url").agg(
        F.min(F.when(F.col("error"), F.col("page"))).alias("first_error"),
        F.min(F.when(F.col("empty"), F.col("page"))).alias("first_empty"))
    plan = marks.join(gaps, "request_url", "left").select(
        "request_url", "first_error",
        F.least(F.col("first_empty"), F.col("gap")).alias("stop"))
    plan = plan.withColumn("failed", F.coalesce(F.col("first_error") < F.col("stop"), F.lit(False)))
    read = pages.join(plan.where(~F.col("failed")), "request_url") \
        .where(F.col("page") < F.col("stop")).select("request_url", "page", "records")
    failed = pages.join(plan.where(F.col("failed")), "request_url") \
        .where(F.col("page") == F.col("first_error")).select("request_url", "page", "http_status")
    return read, failed


def paged_records(spark: SparkSession, pages: DataFrame, report_dir: str | None = None) -> DataFrame:
    """One row per record of every successful request: request_url, page, ordinal, record JSON."""
    read, failed = read_requests(pages)
    if report_dir is not None:
        failed.write.parquet(report_dir)
    return read.select("request_url", "page", F.posexplode("records").alias("ordinal", "record")) \
        .select("request_url", "page", F.col("ordinal").cast("int").alias("ordinal"), "record")


def paged_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record IDs of every page read; failed requests are reported below the shared folder."""
    report = f"{new_output_dir(spark, 'paged_api_scan')}/failed_requests"
    recs = paged_records(spark, read_table(spark, data_dir, "api_pages"), report)
    return recs.select("request_url", "page", "ordinal",
                       F.get_json_object("record", "$.id").alias("record_id"))


def api_entity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity records returned by the paged API, flattened: LEI, legal name, jurisdiction, status."""
    recs = paged_records(spark, read_table(spark, data_dir, "api_pages"))
    attr = F.get_json_object("record", "$.attributes")
    return recs.select(
        "request_url", "page", "ordinal",
        F.get_json_object(attr, "$.lei").alias("lei"),
        F.get_json_object(attr, "$.entity.legalName.name").alias("name"),
        F.get_json_object(attr, "$.entity.jurisdiction").alias("jurisdiction"),
        F.get_json_object(attr, "$.registration.status").alias("status"))


FETCHED_SCHEMA = ("request_url string, page long, page_size long, http_status int, fetched_at timestamp, "
                  "body string")


def fetch_pages(requests: DataFrame, fetch, page_size: int = 100) -> DataFrame:
    """Fetch the pages of every request on executors with ``fetch(request_url, page) -> (status, body)``.

    Each request is read from page 1 until the first page without records or
    the first failed page; requests are spread over tasks, and the pages of
    one request are fetched in order inside one task, as paging requires.
    The result has the layout of a table of fetched pages, which
    :func:`paged_records` reads.
    """
    def has_records(body: str) -> bool:
        """Whether a page body holds records (a body that is not JSON holds none)."""
        import json
        try:
            obj = json.loads(body)
        except ValueError:
            return False
        if isinstance(obj, list):
            return len(obj) > 0
        if isinstance(obj, dict):
            data = obj.get("data")
            return bool(data) if isinstance(data, (list, dict)) else False
        return False

    def run(batches):
        import datetime as dt

        import pandas as pd
        for batch in batches:
            rows = []
            for url in batch["request_url"]:
                page = 1
                while True:
                    status, body = fetch(url, page)
                    rows.append((url, page, page_size, status, dt.datetime.now(dt.timezone.utc), body))
                    if status != 200 or not has_records(body):
                        break
                    page += 1
            yield pd.DataFrame(rows, columns=["request_url", "page", "page_size", "http_status",
                                              "fetched_at", "body"])
    return requests.select("request_url").distinct().mapInPandas(run, FETCHED_SCHEMA)
