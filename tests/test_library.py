"""Library details: routing, the three normalisers and their links and images."""

import datetime as dt
import json

from harvestkit.operators.library import normalize_library, parse_library_docs

T0 = dt.datetime(2024, 1, 1)
COLS = "response_id long, harvest_key string, uri string, status int, content_type string, body string, fetched_at timestamp"


def _docs(spark, bodies):
    rows = [(i, "run", f"https://lib.example/x/{i}.json", status, "application/json", body, T0)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, COLS)


def _run(spark, bodies):
    ents = normalize_library(parse_library_docs(_docs(spark, bodies)))
    return {r.response_id: r for r in ents.collect()}


ITEM = {"class": "Item", "id": "ab-1", "public_uri": "https://lib.example/items/ab-1",
        "collection_uri": "https://lib.example/collections/0f-9a.json", "variant": "fIlE",
        "elements": [{"name": "title", "value": " T "}, {"name": "subject", "value": " \t"},
                     {"name": "subject", "value": "S"}, {"name": "subject", "value": "S"}],
        "access_master_image": {}}


def test_routes_and_reasons(spark):
    got = _run(spark, [(200, json.dumps(ITEM)), (503, None), (200, '{"class": "Item", "id": "x"'),
                       (200, json.dumps({"class": "item", "id": "1"})), (200, "[1]")])
    assert got[0].route == "item" and got[0].valid
    assert got[1].route == "error" and got[1].broken == ["http 503"]
    assert got[2].broken == ["bad json"]
    assert got[3].broken == ["unknown class item"]
    assert got[4].broken == ["bad json"]


def test_item_fields(spark):
    r = _run(spark, [(200, json.dumps(ITEM))])[0]
    assert r.sink_id == "dls-ab-1" and r.variant == "FILE"
    assert r.container_sink_id == "dls-0f-9a"
    assert r.full_text == "" and r.media_type is None
    assert [(e.name, e.value) for e in r.elements] == [
        ("service", "Digital Special Collections"), ("subject", "S"), ("title", " T ")]
    assert [(i.uri, i.crop, i.size, i.master) for i in r.images] == [("", "FULL", 0, True)]


def test_item_without_id_or_image(spark):
    body = dict(ITEM)
    body.pop("id")
    body.pop("access_master_image")
    r = _run(spark, [(200, json.dumps(body))])[0]
    assert not r.valid and r.sink_id is None and "sink_id" in r.broken
    assert r.images == []


def test_collection_fields(spark):
    coll = {"class": "Collection", "id": "c1", "public_uri": None, "elements": [],
            "resource_types": ["", "still image", "text"], "access_systems": ["Digital Library"],
            "package_profile": "Free-Form", "access_uri": " ", "external_id": "E-1",
            "repository_title": "Rare Books", "parent": {"id": "p9"},
            "access_master_image": {"object_uri": "https://img.example/1.jpg"}}
    bare = {"class": "Collection", "id": "c2", "resource_types": ["maps"], "access_systems": []}
    missing = {"class": "Collection", "id": "c3", "resource_types": []}
    got = _run(spark, [(200, json.dumps(coll)), (200, json.dumps(bare)), (200, json.dumps(missing))])
    r = got[0]
    assert set((e.name, e.value) for e in r.elements) == {
        ("resourceType", "Still image"), ("resourceType", "Text"), ("accessSystem", "Digital Library"),
        ("collectionStructure", "Digital Archives"), ("service", "Digital Special Collections"),
        ("externalID", "E-1"), ("repositoryTitle", "Rare Books")}
    assert r.parent_sink_id == "dls-p9" and r.container_name == "Rare Books" and r.source_uri is None
    b = got[1]
    assert ("collectionStructure", "Digitized Materials") in {(e.name, e.value) for e in b.elements}
    assert not any(e.name == "service" for e in b.elements)
    assert b.container_name == "" and b.parent_sink_id is None
    assert not got[2].valid and "access_systems" in got[2].broken


def test_agent_fields(spark):
    agent = {"class": "Agent", "id": 1, "name": "Doe, Sam", "description": None,
             "elements": [{"name": "x", "value": "ignored"}]}
    nameless = {"class": "Agent", "id": 2, "description": "d"}
    text_id = {"class": "Agent", "id": "3", "name": "n"}
    got = _run(spark, [(200, json.dumps(agent)), (200, json.dumps(nameless)), (200, json.dumps(text_id))])
    a = got[0]
    assert a.sink_id == "dls-entity-1" and a.variant == "ENTITY" and a.source_uri.endswith("/0.json")
    assert [(e.name, e.value) for e in a.elements] == [("name", "Doe, Sam"),
                                                       ("service", "Digital Special Collections")]
    assert [(e.name) for e in got[1].elements] == ["service"]
    assert not got[2].valid
