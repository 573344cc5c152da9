"""Totals over subtrees and versions of entities, against plain versions on rows made up for the tests."""

import datetime as dt
import os
import random

import pytest
from harvestkit.operators.history import entity_versions, sightings
from harvestkit.plans import sources


def plain_totals(parent, value):
    below = {}
    for i, p in parent.items():
        below.setdefault(p, []).append(i)
    totals = {}
    for top in parent:
        seen, todo = set(), [top]
        while todo:
            at = todo.pop()
            if at not in seen:
                seen.add(at)
                todo += below.get(at, [])
        totals[top] = sum(value[i] for i in seen)
    return totals


def test_a_return_to_older_content_is_a_new_version(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    image = [("u", "FULL", 0, True)]
    seen = [  # time, response, text, elements
        (1, 1, "a", [("x", "1"), ("y", "2")]), (2, 2, "a", [("y", "2"), ("x", "1"), ("x", "1")]), (3, 3, "b", [("x", "1")]),
        (4, 5, "a", [("x", "1"), ("y", "2")]), (4, 4, None, [("x", "1")]), (6, 6, "", [("x", "1")]), (7, 7, "", None)]
    rows = [("s", f"run{r}", day(t), r, True, "i", None, "ITEM", None, None, None, None, text, e, image) for t, r, text, e in seen]
    rows += [("s", "run9", day(9), 9, False, *rows[0][5:]), ("other", "run8", day(8), 8, True, *rows[0][5:])]
    table = spark.createDataFrame(rows, """sink_id string, harvest_key string, fetched_at timestamp, rid long, valid boolean, source_id string,
        source_uri string, variant string, parent_sink_id string, container_sink_id string, container_name string, media_type string,
        full_text string, elements array<struct<name:string,value:string>>, images array<struct<uri:string,crop:string,size:int,master:boolean>>""")
    got = entity_versions(sightings(table, "rid")).orderBy("sink_id", "version").collect()
    assert [(r.sink_id, r.version, r.harvest_key, r.valid_from.day, r.valid_to and r.valid_to.day, r.sightings) for r in got] == [
        ("other", 1, "run8", 8, None, 1), ("s", 1, "run1", 1, 3, 2), ("s", 2, "run3", 3, 4, 1), ("s", 3, "run4", 4, 4, 1),
        ("s", 4, "run5", 4, 6, 1), ("s", 5, "run6", 6, 7, 1), ("s", 6, "run7", 7, None, 1)]


def test_history_covers_all_entities(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    seen = sum(job(spark, root).count() for job in (
        sources.normalize_items, sources.normalize_collections, sources.normalize_agents, sources.normalize_datasets,
        sources.normalize_papers, sources.normalize_oai_sets, sources.normalize_newspaper_pages))
    history = sources.entity_history(spark, root)
    assert history.where("sink_id not like 'books-%'").groupBy().sum("sightings").first()[0] == seen
    assert history.where("valid_to < valid_from").count() == 0
