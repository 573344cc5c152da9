"""Single-step jobs over each source's landed responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestkit.functions.text import parse_instant
from harvestkit.operators import accounting as acc
from harvestkit.operators import hierarchy, history, profiles
from harvestkit.operators.books import normalize_books
from harvestkit.operators.datasets import normalize_datasets as _normalize_datasets
from harvestkit.operators.datasets import parse_dataset_docs
from harvestkit.operators.entities import sink_id_for
from harvestkit.operators.library import (
    container_name_of_collection, container_of_item, filter_modified_since as _since,
    normalize_library, parent_of_collection, parse_library_docs, access_images)
from harvestkit.operators.newspapers import normalize_newspaper_pages as _normalize_pages
from harvestkit.operators.newspapers import parse_newspaper_docs
from harvestkit.operators.repository import (
    filter_datestamp_range as _datestamp, lower_element_rule, normalize_oai_sets as _norm_sets,
    normalize_papers as _norm_papers, qualified_rule, tag_rule, transform_elements as _transform,
    union_sets_and_records as _union)
from harvestkit.operators.sinks import as_rejects, quarantine, write_snapshot
from harvestkit.operators.sinks import upsert_entities as _upsert
from harvestkit.functions.elements import master_image
from harvestkit.plans import harvests as hv
from harvestkit.session import materialize_table
from harvestkit.sources.fetch import fetch_details as _fetch
from harvestkit.sources.json_listings import is_dataset_index, newest_per, scan_dataset_index, scan_library_listing
from harvestkit.sources.landed import read_table
from harvestkit.sources.manifests import scan_link_manifest as _scan_manifest
from harvestkit.sources.oai import chain_pages, chain_report, oai_records, oai_sets, page_errors, scan_oai

ENTITY_COLS = ["sink_id", "source_id", "source_uri", "parent_sink_id", "container_sink_id",
               "container_name", "variant", "media_type", "full_text", "elements", "images"]


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---- library -------------------------------------------------------------

def scan_offset_listing(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Detail URIs advertised by the library listing pages, one row per URI per run.

    Each unusable page is one failure: a row in the rejects under ``out_dir``, if given. So it is with the other scans.
    """
    rows, bad_pages = scan_library_listing(_t(spark, root, "library_pages"))
    quarantine(as_rejects(bad_pages, "library page", "page_id"), out_dir)
    return rows.select("harvest_key", "offset", "position", "seq", "uri")


def fetch_details(spark: SparkSession, root: str) -> DataFrame:
    """Each listed library URI joined to its newest landed response."""
    rows, _ = scan_library_listing(_t(spark, root, "library_pages"))
    j = _fetch(rows.select("harvest_key", "seq", "uri"), _t(spark, root, "library_docs"))
    return j.select("harvest_key", "seq", "uri", "response_id", "status", "body", "ok", "error")


def _routed(spark, root):
    return parse_library_docs(_t(spark, root, "library_docs"))


def route_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Route of every library response: item, collection, agent or error with its reason."""
    return _routed(spark, root).select("response_id", "route", "reason")


def _library(spark, root, key="library"):
    return normalize_library(_routed(spark, root), key)


def _by_route(spark, root, route):
    return (_library(spark, root).where((F.col("route") == route) & F.col("valid"))
            .select("response_id", "harvest_key", *ENTITY_COLS))


def normalize_items(spark: SparkSession, root: str) -> DataFrame:
    """ITEM and FILE entities of library Item details."""
    return _by_route(spark, root, "item")


def normalize_collections(spark: SparkSession, root: str) -> DataFrame:
    """COLLECTION entities of library Collection details."""
    return _by_route(spark, root, "collection")


def normalize_agents(spark: SparkSession, root: str) -> DataFrame:
    """ENTITY entities of library Agent details."""
    return _by_route(spark, root, "agent")


def validate_entities(spark: SparkSession, root: str) -> DataFrame:
    """Required identity fields of every library entity (item, collection or agent)."""
    from harvestkit.operators.entities import broken_rules
    lib = _library(spark, root).where(F.col("route") != "error")
    rules = broken_rules(F.col("service_key"), F.col("sink_id"), F.col("source_id"))
    return lib.select("response_id", (F.size(rules) == 0).alias("valid"), rules.alias("broken"))


def split_failures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Good and rejected library responses per run; both are written as tables under ``out_dir``, if given."""
    lib = _library(spark, root)
    if out_dir is not None:
        lib = materialize_table(lib, "library")
        quarantine(as_rejects(lib.where("not valid"), "library", "response_id"), out_dir)
        lib.where("valid").select("response_id", "harvest_key", *ENTITY_COLS).write.mode("append").parquet(f"{out_dir}/good")
    return lib.groupBy("harvest_key").agg(
        F.count_if(F.col("valid")).alias("good"), F.count_if(~F.col("valid")).alias("rejects"))


def library_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined library responses with their reason."""
    return (_library(spark, root).where(~F.col("valid"))
            .select("response_id", "harvest_key", "uri", F.array_join("broken", "; ").alias("reason")))


def derive_hierarchy_links(spark: SparkSession, root: str) -> DataFrame:
    """Container and parent keys and container name of library items and collections."""
    r = _routed(spark, root).where(F.col("route").isin("item", "collection"))
    item = F.col("route") == "item"
    return r.select("response_id", "class",
                    F.when(~item, parent_of_collection()).alias("parent_sink_id"),
                    F.when(item, container_of_item()).alias("container_sink_id"),
                    F.when(~item, container_name_of_collection()).alias("container_name"))


def derive_access_images(spark: SparkSession, root: str) -> DataFrame:
    """Master access image of library details and newspaper pages."""
    lib = (parse_library_docs(_t(spark, root, "library_docs")).where(F.col("_v").isNotNull())
           .select("response_id", access_images().alias("images")))
    settings = acc.latest_run_settings(_t(spark, root, "harvest_runs"))
    pages = (parse_newspaper_docs(_t(spark, root, "newspaper_docs")).where(F.col("ok"))
             .join(settings.select("harvest_key", "endpoint"), "harvest_key", "left")
             .select("response_id", F.array(master_image(F.concat(
                 "endpoint", F.lit("/?a=is&oid="), "page_id", F.lit("&type=rawimage")))).alias("images")))
    return lib.unionByName(pages)


def filter_modified_since(spark: SparkSession, root: str, grain: str = "second") -> DataFrame:
    """Library items and collections modified at or after their run's cursor."""
    r = _routed(spark, root).where(F.col("route").isin("item", "collection"))
    settings = acc.latest_run_settings(_t(spark, root, "harvest_runs"))
    r = (r.withColumn("updated_at", parse_instant(F.try_variant_get("_v", "$.updated_at", "string")))
         .join(settings.select("harvest_key", "since"), "harvest_key", "left"))
    return _since(r, F.col("since"), F.col("updated_at"), grain).select(
        "response_id", "harvest_key", "updated_at")


def collection_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Items, files and items with text per library collection."""
    items = (_library(spark, root).where((F.col("route") == "item") & F.col("valid"))
             .withColumn("rid", F.col("response_id")))
    one = hv.latest_per_sink_id(items, ["fetched_at", "rid"])
    return profiles.collection_sizes(one)


def _batch(spark, root):
    return hv.harvest_library(spark, root).entities


def collection_subtrees(spark: SparkSession, root: str) -> DataFrame:
    """Subcollections and items beneath each library collection at any depth."""
    entities = _library(spark, root).where("valid and route in ('item', 'collection')").withColumn("rid", F.col("response_id"))
    one = {route: hv.latest_per_sink_id(entities.where(F.col("route") == route), ["fetched_at", "rid"])
           for route in ("item", "collection")}
    return hierarchy.collection_subtrees(one["collection"], one["item"])


def entity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every harvested entity, with the time for which it held."""
    books, _ = hv.scan_book_pages(_t(spark, root, "book_pages"))
    books = hv.validate_entities(normalize_books(
        books.select("harvest_key", "page_id", "position", "fetched_at", "record", "record_id")).withColumn("service_key", F.lit("books")))
    scanned = _scanned(spark, root)
    seen = [history.sightings(books, "page_id", "position"),
            history.sightings(_library(spark, root), "response_id"),
            history.sightings(_normalize_datasets(_dataset_details(spark, root), "datasets"), "response_id"),
            history.sightings(_sets(spark, root, scanned=scanned), "page_id", "position"),
            history.sightings(_papers(spark, root, scanned=scanned), "page_id", "position"),
            history.sightings(_pages(spark, root), "response_id")]
    return history.entity_versions(reduce(DataFrame.unionByName, seen))


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """New, changed or unchanged class of each harvested library entity against the catalogue."""
    return profiles.catalog_changes(_t(spark, root, "catalog"), _batch(spark, root))


def upsert_entities(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue after upserting the library harvest; written as a new snapshot under ``out_dir``, if given."""
    # every valid entity goes in: the upsert chooses the newest per sink_id in the shuffle that it needs anyway
    batch = hv.harvest_library(spark, root).candidates
    out = _upsert(_t(spark, root, "catalog"), batch, order=hv.WIN_ORDER[1:])
    if out_dir is not None:
        out = spark.read.parquet(write_snapshot(out, out_dir, "catalog"))
    return out.select("sink_id", "harvest_key", "variant", "source_uri", "elements", "images", "updated_at")


def stale_catalog_entries(spark: SparkSession, root: str, service: str = "library") -> DataFrame:
    """Catalogue entities of ``service`` that its latest full harvest did not see."""
    settings = acc.latest_run_settings(_t(spark, root, "harvest_runs"))
    latest = (settings.where((F.col("service_key") == service) & F.col("since").isNull())
              .orderBy(F.col("requested_at").desc(), F.col("harvest_key").desc()).limit(1)
              .select("harvest_key"))
    seen = hv.library_entities(spark, root, runs=latest).where("valid")
    return profiles.stale_catalog_entries(_t(spark, root, "catalog"), seen, service)


# ---- datasets ------------------------------------------------------------

def scan_index_listing(spark: SparkSession, root: str) -> DataFrame:
    """Dataset URLs named by each run's newest index."""
    rows, _ = scan_dataset_index(_t(spark, root, "dataset_docs"))
    return rows.select("harvest_key", "position", "seq", "url")


def _dataset_details(spark, root):
    docs = _t(spark, root, "dataset_docs")
    return parse_dataset_docs(docs.where(~is_dataset_index(F.col("uri"))))


def drop_test_records(spark: SparkSession, root: str) -> DataFrame:
    """Disposition of each dataset detail: kept, skipped (test record) or error."""
    d = _dataset_details(spark, root).where(
        (F.col("status") == 200) & F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)))
    return d.select("response_id", "harvest_key", "disposition")


def normalize_datasets(spark: SparkSession, root: str, key: str = "datasets", out_dir: str | None = None) -> DataFrame:
    """DATA_SET entities of dataset details; broken details go to the rejects under ``out_dir``, if given."""
    entities = _normalize_datasets(_dataset_details(spark, root), key)
    quarantine(as_rejects(entities.where("not valid"), "dataset", "response_id"), out_dir)
    return (entities.where("valid")
            .select("response_id", "harvest_key", *ENTITY_COLS))


# ---- repository ----------------------------------------------------------

def _scanned(spark, root, verb=None):
    """Scanned pages; with ``verb``, pages of other requests aren't parsed."""
    pages = _t(spark, root, "oai_pages")
    return scan_oai(pages.where(F.col("verb") == verb) if verb else pages)


def scan_oai_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Record headers and metadata nodes of each run's ListRecords chain.

    Failed pages and records without an identifier go to the rejects under ``out_dir``, if given.
    """
    scanned = _scanned(spark, root, "ListRecords")
    records = oai_records(scanned)
    unnamed = records.where("identifier is null").withColumn("reason", F.lit("record without identifier"))
    quarantine(as_rejects(page_errors(scanned), "oai page", "page_id").unionByName(as_rejects(unnamed, "repository", "position")), out_dir)
    return records.where(F.col("identifier").isNotNull()).select(
        "harvest_key", "position", "identifier", "datestamp", "set_spec", "deleted", "nodes")


def scan_oai_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets with their description nodes of each run's ListSets chain."""
    return oai_sets(_scanned(spark, root, "ListSets")).select("harvest_key", "position", "spec", "name", "nodes")


def oai_token_chain(spark: SparkSession, root: str) -> DataFrame:
    """Resumption-token chain of each run and verb, and where it breaks."""
    return chain_report(_scanned(spark, root))


def oai_chain_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of each run's token chains with their position and item offset."""
    return chain_pages(_scanned(spark, root))


def elements_from_xml(spark: SparkSession, root: str) -> DataFrame:
    """Set description nodes as elements named by their tag."""
    s = oai_sets(_scanned(spark, root, "ListSets"))
    return s.select("harvest_key", "position", "spec",
                    _transform(F.col("nodes"), tag_rule).alias("elements"))


def elements_from_qualified_xml(spark: SparkSession, root: str) -> DataFrame:
    """Record metadata fields as elements named schema:element:qualifier."""
    r = oai_records(_scanned(spark, root, "ListRecords")).where(F.col("identifier").isNotNull() & ~F.col("deleted"))
    return r.select("harvest_key", "position", "identifier",
                    _transform(F.col("nodes"), qualified_rule).alias("elements"))


def transform_elements(spark: SparkSession, root: str) -> DataFrame:
    """Record nodes through a user rule: lower-cased element attribute, trimmed text."""
    r = oai_records(_scanned(spark, root, "ListRecords")).where(F.col("identifier").isNotNull())
    return r.select("harvest_key", "position",
                    _transform(F.col("nodes"), lower_element_rule).alias("elements"))


def _papers(spark, root, key="repository", scanned=None):
    scanned = scanned if scanned is not None else _scanned(spark, root, "ListRecords")
    r = oai_records(scanned).where(F.col("identifier").isNotNull() & ~F.col("deleted"))
    return _norm_papers(r.withColumn("elements", _transform(F.col("nodes"), qualified_rule)), key)


def _sets(spark, root, key="repository", scanned=None):
    scanned = scanned if scanned is not None else _scanned(spark, root, "ListSets")
    s = oai_sets(scanned)
    return _norm_sets(s.withColumn("elements", _transform(F.col("nodes"), tag_rule)), key)


def normalize_papers(spark: SparkSession, root: str) -> DataFrame:
    """PAPER entities of repository records."""
    return _papers(spark, root).where("valid").select("position", "harvest_key", *ENTITY_COLS)


def normalize_oai_sets(spark: SparkSession, root: str) -> DataFrame:
    """COLLECTION entities of repository sets."""
    return _sets(spark, root).where("valid").select("position", "harvest_key", *ENTITY_COLS)


def union_sets_and_records(spark: SparkSession, root: str) -> DataFrame:
    """One repository feed per run: sets first, then records."""
    scanned = _scanned(spark, root)
    sets = _sets(spark, root, scanned=scanned).where("valid")
    papers = _papers(spark, root, scanned=scanned).where("valid")
    return _union(sets, papers).select("harvest_key", "seq", "kind", "sink_id", "variant")


def filter_datestamp_range(spark: SparkSession, root: str, lo: str | None = None,
                           hi: str | None = None) -> DataFrame:
    """Repository records within optional from/until datestamps (ISO instants)."""
    r = oai_records(_scanned(spark, root, "ListRecords")).where(F.col("identifier").isNotNull())
    lo_c = F.lit(lo).cast("timestamp") if lo else None
    hi_c = F.lit(hi).cast("timestamp") if hi else None
    return _datestamp(r, lo_c, hi_c).select("harvest_key", "position", "identifier", "datestamp")


# ---- newspapers ----------------------------------------------------------

def scan_link_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Page links of each run's finished newspaper manifests; the others' runs get a fatal event under ``out_dir``, if given."""
    links, fatal = _scan_manifest(_t(spark, root, "newspaper_manifests"))
    if out_dir is not None:
        hv.fatal_events(fatal).write.mode("append").parquet(f"{out_dir}/events")
    return links.select("harvest_key", "manifest_id", "link", "seq")


def extract_full_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of each well-formed newspaper page's HTML."""
    return (parse_newspaper_docs(_t(spark, root, "newspaper_docs")).where(F.col("ok"))
            .select("response_id", "full_text"))


def _pages(spark, root):
    settings = acc.latest_run_settings(_t(spark, root, "harvest_runs"))
    parsed = (parse_newspaper_docs(_t(spark, root, "newspaper_docs")).where(F.col("status") == 200)
              .join(settings.select("harvest_key", "endpoint"), "harvest_key", "left"))
    return _normalize_pages(parsed, F.col("endpoint"))


def normalize_newspaper_pages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """NEWSPAPER_PAGE entities of well-formed page documents; the others go to the rejects under ``out_dir``, if given."""
    pages = _pages(spark, root)
    quarantine(as_rejects(pages.where("not valid"), "newspaper", "response_id"), out_dir)
    return pages.where("valid").select("response_id", "harvest_key", *ENTITY_COLS)


def newspaper_issue_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour pages named by harvested pages but never harvested."""
    pages = _pages(spark, root).where("valid")
    # page ids that share a sink_id are different pages all the same
    one = newest_per(pages, ["source_id"], [F.col("fetched_at").desc(), F.col("response_id").desc()])
    return profiles.newspaper_issue_gaps(one)


# ---- all sources ---------------------------------------------------------

def refetched_uris(spark: SparkSession, root: str) -> DataFrame:
    """Detail URIs fetched more than once, and whether their payload changed."""
    cols = ["uri", "harvest_key", "status", "body", "fetched_at"]
    resp = None
    for name in ("library_docs", "dataset_docs", "newspaper_docs"):
        d = _t(spark, root, name).select(F.lit(name).alias("source_table"), *cols)
        resp = d if resp is None else resp.unionByName(d)
    return profiles.refetched_uris(resp)


def assign_sink_ids(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue key of every normalised source id, and whether distinct ids collide."""
    books, _ = hv.scan_book_pages(_t(spark, root, "book_pages"))
    lib = _library(spark, root).where(F.col("route") != "error")
    scanned = _scanned(spark, root)
    ds = _normalize_datasets(_dataset_details(spark, root), "datasets")
    triples = (
        books.select(F.lit("book").alias("scheme"), F.lit("books").alias("key"),
                     F.col("record_id").cast("string").alias("source_id"))
        .unionByName(ds.select(F.lit("slug").alias("scheme"), F.lit("datasets").alias("key"), "source_id"))
        .unionByName(_papers(spark, root, scanned=scanned).select(
            F.lit("slug").alias("scheme"), F.lit("repository").alias("key"), "source_id"))
        .unionByName(_sets(spark, root, scanned=scanned).select(
            F.lit("slug").alias("scheme"), F.lit("repository").alias("key"), "source_id"))
        .unionByName(_pages(spark, root).select(F.lit("page").alias("scheme"),
                                                F.lit("newspapers").alias("key"), "source_id"))
        .unionByName(lib.select(F.when(F.col("route") == "agent", "agent").otherwise("library").alias("scheme"),
                                F.lit("library").alias("key"), "source_id"))
        .distinct())
    keyed = triples.withColumn("sink_id", sink_id_for(F.col("scheme"), F.col("key"), F.col("source_id")))
    # ids sharing a sink_id are few (a collision), and a null sink_id leaves at most one
    # row per scheme and key after the distinct, so this window has no hot partition
    same_sink = Window.partitionBy("key", "sink_id")
    collided = F.col("sink_id").isNotNull() & (F.size(F.collect_set("source_id").over(same_sink)) > 1)
    return (keyed.select("scheme", "source_id", "sink_id", collided.alias("collided"))
            .dropDuplicates(["scheme", "source_id"]))
