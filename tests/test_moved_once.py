"""Wide columns are shuffled once by the detail lookup and once by the upsert. All rows are made up for the tests."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from harvestkit.operators.sinks import latest_per_sink_id, upsert_entities
from harvestkit.plans import sources
from harvestkit.plans.harvests import WIN_ORDER

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture
def fixed_plans(spark):
    """Plans as for large tables: no side of a join is small enough to be broadcast."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def shuffles_of(df, column):
    """Number of shuffles in the plan of ``df`` that carry ``column``."""
    def count(node):
        below = node.children()
        own = node.nodeName() == "Exchange" and f"{column}#" in node.output().mkString(" ")
        return own + sum(count(below.apply(i)) for i in range(below.size()))
    return count(df._jdf.queryExecution().executedPlan())


def test_upsert_chooses_among_all_sightings(spark):
    kind = """sink_id string, service_key string, source_id string, source_uri string, parent_sink_id string, container_sink_id string,
        container_name string, variant string, media_type string, full_text string, elements array<struct<name:string,value:string>>,
        images array<struct<uri:string,crop:string,size:int,master:boolean>>, harvest_key string, {} timestamp"""
    row = lambda sink, text, run, at: (sink, "library", "i", None, None, None, None, "ITEM", None, text, [("n", text)], [], run, at)
    catalog = spark.createDataFrame([row("kept", "old", "r0", DAY), row("a", "old", "r0", DAY + dt.timedelta(9)), row("kept", "older", "r0", None),
                                     row(None, "old", "r0", DAY)], kind.format("updated_at"))
    times = [None, DAY, DAY + dt.timedelta(1)]
    ways = itertools.product(("a", "new", None), times, (None, 1, 2), (0, 1), ("r1", "r2"))
    batch = spark.createDataFrame([(*row(sink, f"{at} {rid} {place} {run}", run, at), rid, place) for sink, at, rid, place, run in ways],
                                  kind.format("fetched_at") + ", rid long, position int")
    of = lambda df: sorted(map(str, df.collect()))
    got = upsert_entities(catalog, batch, order=WIN_ORDER[1:])
    assert of(got) == of(upsert_entities(catalog, latest_per_sink_id(batch, WIN_ORDER)))
    assert {r.sink_id: r.full_text for r in got.collect()} == {
        "kept": "old", **dict.fromkeys(("a", "new", None), f"{times[2]} 2 1 r2")}


def test_upserted_harvest_is_shuffled_once_by_entity(spark, data_root, fixed_plans):
    upserted = sources.upsert_entities(spark, os.path.join(data_root, "sf0.001"))
    assert shuffles_of(upserted.where(F.size("elements") >= 0), "elements") == 1
