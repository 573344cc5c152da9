"""Costly columns are computed once per row, however many filters depend on them. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harvestkit.functions.columns import computed_once
from harvestkit.sources.json_listings import scan_book_pages

DOCS = "response_id long, harvest_key string, uri string, status int, body string, fetched_at timestamp"


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def docs(spark, tmp_path):
    bodies = [(200, '{"class": "Item", "id": "a"}'), (200, '{"class": "Item", "id": "a"}'), (200, None), (200, ""), (500, "{}"), (None, "{}")]
    rows = [(i, "run", None if i == 1 else "u", status, body, dt.datetime(2024, 1, 1)) for i, (status, body) in enumerate(bodies)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/docs")
    return spark.read.parquet(f"{tmp_path}/docs")


def test_rows_stay_as_they_are(docs):
    one = computed_once(docs, "length", F.length("body"))
    assert one.columns == [*docs.columns, "length"]
    assert sorted(one.collect(), key=str) == sorted(docs.withColumn("length", F.length("body")).collect(), key=str)


def test_books_without_an_id_are_found_in_one_parse(docs):
    pages = docs.withColumnRenamed("response_id", "page_id").withColumn("uri", F.lit("u?page=1")).withColumn(
        "body", F.lit('{"results": [{"id": 1}, {"id": "x"}, null]}'))
    records, _ = scan_book_pages(pages)
    named = records.where("record_id is not null and record_id > 0")
    assert plan(named.select("record_id")).count("parseJson(") == 1
    assert [r.record_id for r in named.collect()] == [1]
