"""Per-record views against their SQL statements, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leiledger.functions.ids import repeated_void_id, statement_id
from leiledger.plans import record_views as rv
from leiledger.sources.tables import attach_content_date

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    (rv.version_keys, rv.VERSION_KEYS_SQL),
    (rv.statement_ids, rv.STATEMENT_IDS_SQL),
    (rv.series_keys, rv.SERIES_KEYS_SQL),
    (rv.statement_dates, rv.STATEMENT_DATES_SQL),
    (rv.publication_details, rv.PUBLICATION_DETAILS_SQL),
    (rv.addresses, rv.ADDRESSES_SQL),
    (rv.identifiers, rv.IDENTIFIERS_SQL),
    (rv.source_types, rv.SOURCE_TYPES_SQL),
    (rv.interest_start_dates, rv.INTEREST_START_DATES_SQL),
    (rv.interest_levels, rv.INTEREST_LEVELS_SQL),
    (rv.parent_categories, rv.PARENT_CATEGORIES_SQL),
    (rv.annotations, rv.ANNOTATIONS_SQL),
    (rv.jurisdiction_names, rv.JURISDICTION_NAMES_SQL),
    (rv.drop_empty_extension, rv.DROP_EMPTY_EXTENSION_SQL),
    (attach_content_date, rv.ATTACH_CONTENT_DATE_SQL),
    (rv.table_counts, rv.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_view_matches_sql(spark, sf_dir, odd_dir, query, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(query(spark, folder), duck(folder), sql)


# Seeds and IDs are published test vectors for the statement ID formula.
ID_VECTORS = [
    ("097900CAKA0000022867_2022-10-25T08:00:54.268+02:00", "entityStatement",
     "ca229e51-cb6b-11b8-4ed7-48935aed30ad"),
    ("213800FERQ5LE3H7WJ58_2023-03-02T09:07:52.390Z", "entityStatement",
     "11739b48-9df9-2d05-34aa-79c04d5cca06"),
    ("00TR8NKAEL48RGTZEW89_2023-08-03T08:48:03.080+02:00", "entityStatement",
     "790b76d5-0db6-9d26-bb84-1d57963c4638"),
    ("790b76d5-0db6-9d26-bb84-1d57963c4638", "voided", "c9c4f816-ec2e-5292-4a0c-5b1680ff46a0"),
    ("213800WJNSJKGNHNUX19_549300JB5JF78ZEGHF43_IS_ULTIMATELY_CONSOLIDATED_BY_2018-03-23T14:07:34.397Z",
     "ownershipOrControlStatement", "3f31f4cb-16dd-a251-144f-b871b330d5eb"),
    ("213800WJNSJKGNHNUX19", "entityStatement", "c892c662-2904-0c7d-5978-07108d102c33"),
]


def test_statement_id_vectors(spark):
    df = spark.createDataFrame([(s, r, e) for s, r, e in ID_VECTORS], "seed string, role string, want string")
    got = df.select(statement_id(F.col("seed"), F.col("role")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_repeated_void_ids(spark):
    df = spark.createDataFrame([("abc", 0), ("abc", 1), ("abc", 3), (None, 2)], "base string, k int")
    got = df.select(repeated_void_id("base", "k", "voided").alias("v")).collect()
    once = spark.range(1).select(statement_id(F.lit("abc"), "voided").alias("x")).first().x
    twice = spark.range(1).select(statement_id(F.lit(once), "voided").alias("x")).first().x
    thrice = spark.range(1).select(statement_id(F.lit(twice), "voided").alias("x")).first().x
    assert [r.v for r in got] == ["abc", once, thrice, None]
