"""Entity helpers, catalogue upserts and sink documents."""

import datetime as dt
import json
import os

import pytest

from pyspark.sql import functions as F

from harvestkit.operators.entities import (
    distinct_elements, distinct_images, entities_from_table, sink_id_for)
from harvestkit.operators.sinks import CATALOG_COLUMNS, sink_documents, status_documents, upsert_entities
from harvestkit.schemas import TABLES

T0 = dt.datetime(2024, 1, 1)


def test_distinct_elements_and_images(spark):
    df = spark.createDataFrame(
        [("s1", [("b", "1"), ("a", "x"), ("b", "1"), ("a: b", "c"), ("a", "b: c")],
          [("u1", "FULL", 0, True), ("u2", "SQUARE", 64, False), ("u1", "SQUARE", 9, False)]),
         ("s2", None, None)],
        "sink_id string, elements array<struct<name:string,value:string>>, "
        "images array<struct<uri:string,crop:string,size:int,master:boolean>>")
    e = {r.sink_id: r for r in distinct_elements(df).collect()}
    assert [(x.name, x.value) for x in e["s1"].elements] == [("a", "b: c"), ("a", "x"), ("a: b", "c"), ("b", "1")]
    assert e["s1"].n_removed == 1 and e["s2"].elements == [] and e["s2"].n_removed == 0
    i = {r.sink_id: r.images for r in distinct_images(df).collect()}
    assert [(x.uri, x.crop) for x in i["s1"]] == [("u1", "FULL"), ("u2", "SQUARE")]
    assert i["s2"] == []


def test_sink_id_schemes(spark):
    df = spark.createDataFrame([("book", "7"), ("slug", "10.1/a"), ("slug", "10/1.a"), ("page", "A.1.2"),
                                ("library", "ab"), ("agent", "3"), ("slug", ""), ("slug", "é😀")],
                               "scheme string, sid string")
    got = [r.k for r in df.select(sink_id_for(F.col("scheme"), F.lit("key"), F.col("sid")).alias("k")).collect()]
    assert got == ["key-7", "key-10_1_a", "key-10_1_a", "idnc-A_1_2", "dls-ab", "dls-entity-3", None, "key-__"]


def test_entities_from_table(spark):
    df = spark.createDataFrame([("1", "u1", "ITEM", "t1"), ("2", "u2", "WEIRD", None), (None, "u3", "ITEM", "x"),
                                ("4", "", "BOOK", "y")], "id string, uri string, kind string, title string")
    out = entities_from_table(df, "test_source", {"source_id": "id", "source_uri": "uri", "variant": "kind"},
                              ["title"])
    got = {r.source_id: r for r in out.collect()}
    assert got["1"].sink_id == "test_source-1" and got["1"].valid
    assert [(e.name, e.value) for e in got["1"].elements] == [("title", "t1")]
    assert got["2"].variant == "UNKNOWN" and got["2"].elements == []
    assert got[None].broken == ["sink_id", "source_id"]
    assert got["4"].broken == ["source_uri"]


def _catalog(spark, rows):
    return spark.createDataFrame(rows, TABLES["catalog"])


def _row(sid, key, ts, title):
    return (sid, "library", sid[4:], None, None, None, None, "ITEM", None, "",
            [("title", title)], [], key, ts)


def test_upsert_replaces_whole_entity_and_is_idempotent(spark):
    cat = _catalog(spark, [_row("dls-a", "old", T0, "A"), _row("dls-b", "old", T0, "B")])
    later = T0 + dt.timedelta(days=1)
    batch_rows = [_row("dls-b", "new", later, "B2"), _row("dls-b", "new2", T0, "B-older"),
                  _row("dls-c", "new", later, "C")]
    batch = _catalog(spark, batch_rows).withColumnRenamed("updated_at", "fetched_at")
    once = upsert_entities(cat, batch)
    twice = upsert_entities(once.select(*CATALOG_COLUMNS), batch)
    rows = lambda d: sorted((r.sink_id, r.harvest_key, r.elements[0].value, r.updated_at) for r in d.collect())
    assert rows(once) == rows(twice)
    assert rows(once) == [("dls-a", "old", "A", T0), ("dls-b", "new", "B2", later), ("dls-c", "new", "C", later)]


def test_sink_documents(spark):
    cat = _catalog(spark, [("s1", "lib", "1", None, None, None, None, "FILE", None, None,
                            [("t", "v")], [("u", "FULL", 0, True), ("w", "SQUARE", 64, False)], "h", T0),
                           ("s2", "books", "2", "http://b", "p", "c", "n", "DATA_SET", "m", "txt", [], [], "h", T0)])
    docs = {r.id: json.loads(r.json) for r in sink_documents(cat).collect()}
    assert docs["s1"] == {"id": "s1", "source_id": "1", "service_key": "lib", "harvest_key": "h",
                          "variant": "Item", "elements": [{"name": "t", "value": "v"}],
                          "images": [{"crop": "full", "size": "full", "uri": "u", "master": True},
                                     {"crop": "square", "size": 64, "uri": "w", "master": False}]}
    assert docs["s2"]["variant"] == "DataSet" and docs["s2"]["parent_id"] == "p"
    assert docs["s2"]["container_id"] == "c" and docs["s2"]["full_text"] == "txt"


def test_status_documents(spark):
    st = spark.createDataFrame([("h", "ABORTED", 50, 2, 48, ["m"])],
                               "harvest_key string, lifecycle string, num_reported long, num_succeeded long, "
                               "num_failed long, messages array<string>")
    r = status_documents(st).collect()[0]
    assert r.status == 2 and r.num_items == 50
    assert json.loads(r.json) == {"status": 2, "num_items": 50, "num_succeeded": 2, "num_failed": 48,
                                  "messages": ["m"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sink_documents_match_plain_rules_on_tables(spark, data_root, folder):
    from harvestkit.sources.landed import read_table
    names = {"BOOK": "Book", "COLLECTION": "Collection", "DATA_SET": "DataSet",
             "NEWSPAPER_PAGE": "NewspaperPage", "PAPER": "Paper"}

    def drop_nulls(d):
        return {k: v for k, v in d.items() if v is not None}

    def document(r):
        return drop_nulls({
            "id": r.sink_id, "source_id": r.source_id, "source_uri": r.source_uri,
            "service_key": r.service_key, "harvest_key": r.harvest_key,
            "parent_id": r.parent_sink_id, "container_id": r.container_sink_id,
            "container_name": r.container_name, "variant": names.get(r.variant, "Item"),
            "media_type": r.media_type, "full_text": r.full_text,
            "elements": [drop_nulls({"name": e.name, "value": e.value}) for e in r.elements or []],
            "images": [drop_nulls({"crop": i.crop.lower() if i.crop is not None else None,
                                   "size": i.size if i.size is not None and i.size > 0 else "full",
                                   "uri": i.uri, "master": i.master}) for i in r.images or []]})

    cat = read_table(spark, os.path.join(data_root, folder), "catalog")
    want = {r.sink_id: document(r) for r in cat.collect()}
    got = {r.id: json.loads(r.json) for r in sink_documents(cat).collect()}
    assert got == want


def test_harvest_write_lands_snapshot_rejects_status_and_errors(spark, small):
    import tempfile
    from harvestkit.plans import harvests, runs
    from harvestkit.sources.landed import read_table
    out = tempfile.mkdtemp(prefix="harvest-out-")
    catalog = read_table(spark, small, "catalog")
    result = harvests.harvest_books(spark, small)
    paths = result.write(out, catalog=catalog, status=runs.harvest_status(spark, small),
                         errors=runs.export_error_report(spark, small))
    snap = spark.read.parquet(paths["catalog"])
    ids = {r.sink_id for r in catalog.select("sink_id").collect()} | \
        {r.sink_id for r in result.entities.select("sink_id").collect()}
    assert snap.count() == len(ids) == snap.select("sink_id").distinct().count()
    fresh = {r.sink_id: r.harvest_key for r in result.entities.select("sink_id", "harvest_key").collect()}
    landed = {r.sink_id: r.harvest_key for r in snap.where(F.col("sink_id").isin(list(fresh))).collect()}
    assert landed == fresh
    rejects = spark.read.parquet(paths["rejects"])
    assert rejects.where(F.col("reason").isNull()).count() == 0
    assert spark.read.parquet(paths["status"]).count() > 0
    assert spark.read.parquet(paths["errors"]).count() > 0
    again = result.write(out, catalog=catalog)
    assert again["catalog"] != paths["catalog"] and spark.read.parquet(paths["catalog"]).count() == len(ids)
