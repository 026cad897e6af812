"""Paged API reading against a plain-Python reader of the same pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from leiledger.sources import api


def _records(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if isinstance(obj, list):
        return obj
    if isinstance(obj, dict):
        data = obj.get("data")
        if isinstance(data, list):
            return data
        if isinstance(data, dict):
            return [data]
        return []
    return None


def expected(rows):
    latest = {}
    for r in rows:
        key = (r["request_url"], r["page"])
        rank = (r["fetched_at"], r["http_status"], r["body"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, r)
    by_url = {}
    for (url, page), (_, r) in latest.items():
        by_url.setdefault(url, {})[page] = r
    out = set()
    for url, pages in by_url.items():
        got, page = [], 1
        while page in pages:
            r = pages[page]
            recs = _records(r["body"]) if r["http_status"] == 200 else None
            if recs is None:
                got = []
                break
            if not recs:
                break
            got += [(url, page, i, rec.get("id")) for i, rec in enumerate(recs)]
            page += 1
        out.update(got)
    return out


def _check(spark, pages_df):
    rows = [r.asDict() for r in pages_df.collect()]
    got = {tuple(r) for r in api.paged_records(spark, pages_df)
           .selectExpr("request_url", "page", "ordinal", "get_json_object(record, '$.id')").collect()}
    assert got == expected(rows)
    return got


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_landed_pages_match_plain_reader(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    got = _check(spark, spark.read.parquet(f"{folder}/api_pages.parquet"))
    assert got


def rec(i):
    return {"id": f"R{i}", "attributes": {"lei": f"L{i}"}}


def arr(*ids):
    return json.dumps([rec(i) for i in ids])


def test_made_up_pages(spark):
    # Made-up pages for the test: an error before the end, an error after an empty page,
    # a gap in page numbers, one object under data, and a refetched page.
    t0 = dt.datetime(2023, 9, 1)
    t1 = dt.datetime(2023, 9, 2)
    rows = [
        ("u1", 1, 200, t0, arr(1, 2)), ("u1", 2, 503, t0, '{"errors":[]}'), ("u1", 3, 200, t0, "[]"),
        ("u2", 1, 200, t0, json.dumps({"data": [rec(3)]})), ("u2", 2, 200, t0, '{"data":[]}'),
        ("u2", 3, 500, t0, "oops"),
        ("u3", 1, 200, t0, json.dumps({"data": rec(4)})), ("u3", 3, 200, t0, arr(5)),
        ("u4", 1, 200, t0, arr(6)), ("u4", 1, 200, t1, arr(7, 8)), ("u4", 2, 200, t0, "["),
        ("u5", 2, 200, t0, arr(9)),
        # Fetched twice at the same time: the greater status counts, here an error with the smaller body text.
        ("u6", 1, 200, t0, arr(10)), ("u6", 1, 500, t0, "A"), ("u6", 2, 200, t0, "[]"),
    ]
    df = spark.createDataFrame(rows, "request_url string, page long, http_status int, fetched_at timestamp, body string")
    got = _check(spark, df)
    assert {g[0] for g in got} == {"u2", "u3"}


def test_fetched_pages_read_like_landed_ones(spark):
    # Made-up API for the test: u1 has two pages then an empty one, u2 fails on page 2.
    pages = {("u1", 1): (200, arr(1, 2)), ("u1", 2): (200, json.dumps({"data": [rec(3)]})),
             ("u1", 3): (200, '{"data":[]}'), ("u2", 1): (200, arr(4)), ("u2", 2): (503, '{"errors":[]}')}

    def fetch(url, page):
        return pages.get((url, page), (404, "{}"))

    requests = spark.createDataFrame([("u1",), ("u2",), ("u1",)], "request_url string")
    fetched = api.fetch_pages(requests, fetch)
    assert fetched.count() == 5
    got = {(r.request_url, r.page, r.ordinal) for r in api.paged_records(spark, fetched).collect()}
    assert got == {("u1", 1, 0), ("u1", 1, 1), ("u1", 2, 0)}


def test_entity_pages_flatten_like_a_plain_reader(spark, sf_dir):
    pages = spark.read.parquet(f"{sf_dir}/api_pages.parquet")
    got = {(r.request_url, r.page, r.ordinal): (r.lei, r.name, r.jurisdiction, r.status)
           for r in api.api_entity_pages(spark, sf_dir).collect()}
    want = {}
    records = api.paged_records(spark, pages).collect()
    for r in records:
        attrs = json.loads(r.record).get("attributes") or {}
        entity = attrs.get("entity") or {}
        want[(r.request_url, r.page, r.ordinal)] = (
            attrs.get("lei"), (entity.get("legalName") or {}).get("name"), entity.get("jurisdiction"),
            (attrs.get("registration") or {}).get("status"))
    assert got and got == want
