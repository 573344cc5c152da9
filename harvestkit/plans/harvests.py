"""Whole harvests of each source, from landed pages to one entity per sink_id.

Every harvest returns a :class:`HarvestResult` holding the winning entities,
the quarantined rejects and the failed listing pages; :meth:`HarvestResult.write`
lands a catalogue snapshot (by sink_id), the rejects, the per-run status and
the error report. The registered queries return ``result.entities``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.functions.text import iso_instant, parse_instant
from harvestkit.operators import accounting as acc
from harvestkit.operators.books import normalize_books
from harvestkit.operators.datasets import normalize_datasets, parse_dataset_docs
from harvestkit.operators.entities import validate_entities
from harvestkit.operators.library import normalize_library, parse_library_docs
from harvestkit.operators.newspapers import normalize_newspaper_pages, parse_newspaper_docs
from harvestkit.operators.ranking import keep_first
from harvestkit.operators.repository import (
    filter_datestamp_range, normalize_oai_sets, normalize_papers, qualified_rule, tag_rule,
    transform_elements, union_sets_and_records)
from harvestkit.operators.sinks import as_rejects, latest_per_sink_id, upsert_entities, write_snapshot
from harvestkit.session import materialize_table
from harvestkit.sources.fetch import fetch_details
from harvestkit.sources.json_listings import scan_book_pages, scan_dataset_index, scan_library_listing
from harvestkit.sources.landed import read_table
from harvestkit.sources.manifests import links_of_sound_runs, scan_link_manifest
from harvestkit.sources.oai import oai_records, oai_sets, page_errors, scan_oai

ENTITY_OUT = ["sink_id", "harvest_key", "source_id", "source_uri", "variant", "media_type",
              "full_text", "container_sink_id", "parent_sink_id", "elements", "images"]

# Order of candidates for one sink_id: newest fetch, then larger response or
# page id, then larger position, then run key (for a stable choice).
WIN_ORDER = ["fetched_at", "rid", "position", "harvest_key"]


@dataclass
class HarvestResult:
    """Outputs of one harvest job."""

    entities: DataFrame      # one row per sink_id, ENTITY_OUT + service_key, fetched_at
    candidates: DataFrame    # every valid entity before the per-sink_id choice
    rejects: DataFrame       # harvest_key, source, uri, record, reason
    events: DataFrame | None = None  # fatal events of runs that can't go on

    def write(self, out_dir: str, catalog: DataFrame | None = None,
              status: DataFrame | None = None, errors: DataFrame | None = None) -> dict:
        """Land the new catalogue snapshot, rejects, run status and error report."""
        paths = {}
        batch = self.entities
        if catalog is not None:
            merged = upsert_entities(catalog, batch.withColumn("rid", F.lit(None).cast("long")),
                                     order=[])
        else:
            merged = batch.withColumn("updated_at", F.col("fetched_at"))
        paths["catalog"] = write_snapshot(merged, out_dir, "catalog")
        paths["rejects"] = os.path.join(out_dir, "rejects")
        self.rejects.write.mode("append").parquet(paths["rejects"])
        if self.events is not None:
            paths["events"] = os.path.join(out_dir, "events")
            self.events.write.mode("append").parquet(paths["events"])
        if status is not None:
            paths["status"] = os.path.join(out_dir, "status")
            status.write.mode("append").parquet(paths["status"])
        if errors is not None:
            paths["errors"] = os.path.join(out_dir, "errors")
            errors.write.mode("append").parquet(paths["errors"])
        return paths


def _finish(valid: DataFrame, rejects: DataFrame, events: DataFrame | None = None) -> HarvestResult:
    winners = latest_per_sink_id(valid, WIN_ORDER)
    cols = ENTITY_OUT + ["container_name", "service_key", "fetched_at"]
    return HarvestResult(winners.select(*cols), valid, rejects, events)


def harvest_books(spark: SparkSession, root: str, key: str = "books") -> HarvestResult:
    """Book pages -> records (cap per run) -> BOOK entities -> newest per sink_id."""
    pages = read_table(spark, root, "book_pages")
    settings = acc.latest_run_settings(read_table(spark, root, "harvest_runs"))
    capped, bad_pages = scan_book_pages(pages, caps=settings)
    capped = capped.withColumn("rid", F.col("page_id"))
    ents = validate_entities(
        normalize_books(capped.select("harvest_key", "seq", "rid", "position", "fetched_at",
                                      "record", "record_id"), key)
        .withColumn("service_key", F.lit(key)))
    no_id = capped.where(F.col("record_id").isNull()).withColumn("reason", F.lit("record without integer id"))
    rejects = (as_rejects(ents.where(~F.col("valid")), "book", "source_id").unionByName(as_rejects(no_id, "book", "seq"))
               .unionByName(as_rejects(bad_pages, "book page", "page_id")))
    return _finish(ents.where("valid"), rejects)


def library_entities(spark: SparkSession, root: str, key: str = "library",
                     runs: DataFrame | None = None, settings: DataFrame | None = None) -> DataFrame:
    """Routed and normalised library entities of every listed URI (all, valid or not).

    ``runs`` (a ``harvest_key`` column) restricts the listing to those runs
    before the lookup; the newest response of a URI is still chosen over all
    runs. With ``settings``, each run's listing is first cut to its first
    ``cap`` rows by ``seq`` (ties by offset and position), failures
    included, so later rows are never looked up. Columns: the entity
    columns plus ``harvest_key, seq, rid, position, fetched_at, route,
    reason, broken, valid, response_id``, and ``modified``, when an item or
    a collection last changed.
    """
    docs = read_table(spark, root, "library_docs")
    listed, _ = scan_library_listing(read_table(spark, root, "library_pages"))
    if runs is not None:
        listed = listed.join(runs.select("harvest_key"), "harvest_key", "left_semi")
    if settings is not None:
        # the listing is small next to the details; it is written once since the cap reads it twice
        listed = keep_first(materialize_table(listed, "library-listing"), "harvest_key",
                            ["seq", "offset", "position"], settings)
    fetched = fetch_details(listed.select("harvest_key", "seq", "offset", "position", "uri"), docs)
    routed = parse_library_docs(
        fetched.withColumn("status", F.coalesce(F.col("status"), F.lit(404)))
        .withColumn("fetched_at", F.col("response_fetched_at"))
        .withColumn("rid", F.col("response_id")))
    routed = routed.withColumn("reason", F.when(F.col("error") == "missing", F.lit("missing"))
                               .otherwise(F.col("reason")))
    routed = routed.withColumn("modified", F.when(F.col("route").isin("item", "collection"), parse_instant(
        F.try_variant_get("_v", "$.updated_at", "string"))))
    return normalize_library(routed, key)


def harvest_library(spark: SparkSession, root: str, key: str = "library") -> HarvestResult:
    """Listing -> cap per run -> detail lookup -> route by class -> normalise -> newest per sink_id."""
    settings = acc.latest_run_settings(read_table(spark, root, "harvest_runs"))
    ents = library_entities(spark, root, key, settings=settings)
    rejects = as_rejects(ents.where(~F.col("valid")), "library", "source_id")
    return _finish(ents.where("valid"), rejects)


def listed_datasets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Parsed detail of every dataset that an index lists, test records included, and the unusable indexes."""
    docs = read_table(spark, root, "dataset_docs")
    listed, bad_index = scan_dataset_index(docs)
    details = docs.where(~F.col("uri").rlike(r"^[^?#]*/datasets([?#].*)?$"))
    fetched = fetch_details(listed.select("harvest_key", "seq", "position", F.col("url").alias("uri")),
                            details, only_ok=True)
    parsed = parse_dataset_docs(
        fetched.withColumn("status", F.coalesce(F.col("status"), F.lit(404)))
        .withColumn("fetched_at", F.col("response_fetched_at")).withColumn("rid", F.col("response_id")))
    return parsed, bad_index


def harvest_datasets(spark: SparkSession, root: str, key: str = "datasets") -> HarvestResult:
    """Index -> newest 200 detail per URL -> skip test records -> normalise -> newest per sink_id."""
    parsed, bad_index = listed_datasets(spark, root)
    ents = normalize_datasets(parsed, key)
    ents = ents.withColumn("broken", F.when(F.col("error") == "missing", F.array(F.lit("missing")))
                           .otherwise(F.col("broken")))
    rejects = (as_rejects(ents.where(~F.col("valid")), "dataset", "source_id")
               .unionByName(as_rejects(bad_index, "dataset index")))
    return _finish(ents.where("valid"), rejects)


def repository_feed(spark: SparkSession, root: str, key: str = "repository", incremental: bool = True):
    """Scanned OAI pages, normalised sets and records of every run.

    If ``incremental``, records from before a run's start date are left out.
    """
    scanned = scan_oai(read_table(spark, root, "oai_pages"))
    settings = acc.latest_run_settings(read_table(spark, root, "harvest_runs"))
    sets = normalize_oai_sets(
        oai_sets(scanned).withColumn("elements", transform_elements(F.col("nodes"), tag_rule)), key)
    recs = oai_records(scanned)
    if incremental:
        recs = recs.join(settings.select("harvest_key", "since"), "harvest_key", "left")
        recs = filter_datestamp_range(recs, lo=F.col("since")).drop("since")
    papers = normalize_papers(recs.withColumn(
        "elements", transform_elements(F.col("nodes"), qualified_rule)), key)
    return scanned, sets, papers


def harvest_repository(spark: SparkSession, root: str, key: str = "repository") -> HarvestResult:
    """Sets and records of each run's OAI chain -> COLLECTION and PAPER entities -> newest per sink_id."""
    scanned, sets, papers = repository_feed(spark, root, key)
    feed = union_sets_and_records(sets, papers).withColumn("rid", F.col("page_id"))
    rejects = (as_rejects(feed.where(~F.col("valid")), "repository", "identifier")
               .unionByName(as_rejects(page_errors(scanned), "oai page", "page_id")))
    return _finish(feed.where("valid"), rejects)


def newspaper_entities(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Entities of every manifest link joined to its newest page response, and failed runs."""
    links, fatal = scan_link_manifest(read_table(spark, root, "newspaper_manifests"))
    links = links_of_sound_runs(links, fatal)
    docs = read_table(spark, root, "newspaper_docs")
    fetched = fetch_details(links.select("harvest_key", "seq", F.col("manifest_id").alias("position"), "place",
                                         F.col("link").alias("uri")), docs)
    parsed = parse_newspaper_docs(
        fetched.withColumn("status", F.coalesce(F.col("status"), F.lit(404)))
        .withColumn("fetched_at", F.col("response_fetched_at")).withColumn("rid", F.col("response_id"))
        .drop("response_harvest_key", "response_fetched_at", "ok"))
    settings = acc.latest_run_settings(read_table(spark, root, "harvest_runs"))
    with_ep = parsed.join(settings.select("harvest_key", "endpoint"), "harvest_key", "left")
    ents = normalize_newspaper_pages(with_ep, F.col("endpoint"))
    ents = ents.withColumn("broken", F.when(F.col("error") == "missing", F.array(F.lit("missing")))
                           .otherwise(F.col("broken")))
    return ents.withColumn("valid", F.size("broken") == 0), fatal


def harvest_newspapers(spark: SparkSession, root: str) -> HarvestResult:
    """Finished manifests -> newest page response per link -> parse -> newest per sink_id."""
    ents, fatal = newspaper_entities(spark, root)
    rejects = (as_rejects(ents.where(~F.col("valid")), "newspaper", "source_id")
               .unionByName(as_rejects(fatal, "newspaper manifest")))
    return _finish(ents.where("valid"), rejects, fatal_events(fatal))


def harvest_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """All five sources upserted together into the catalogue; newest fetch wins across sources."""
    parts = [harvest_books(spark, root), harvest_library(spark, root), harvest_datasets(spark, root),
             harvest_repository(spark, root), harvest_newspapers(spark, root)]
    union = None
    for p in parts:
        e = p.entities.select(*ENTITY_OUT, "container_name", "service_key", "fetched_at")
        union = e if union is None else union.unionByName(e)
    # the upsert keeps the newest batch row per sink_id (ties: larger run key) in one shuffle
    catalog = read_table(spark, root, "catalog")
    return upsert_entities(catalog, union, order=["harvest_key"])


def fatal_events(fatal: DataFrame) -> DataFrame:
    """A ``fatal`` run event for each run whose manifest was unfinished."""
    return fatal.select("harvest_key", F.current_timestamp().alias("ts"),
                        F.lit("fatal").alias("event"), F.col("reason").alias("message"))


__all__ = ["HarvestResult", "harvest_books", "harvest_library", "harvest_datasets",
           "harvest_repository", "harvest_newspapers", "harvest_all_sources", "iso_instant"]


# ---- DuckDB statements over the landed tables, stating what the library jobs return ----

def _library_sql() -> dict[str, str]:
    from harvestkit.operators.library import (
        NORMALIZE_AGENTS_SQL, NORMALIZE_COLLECTIONS_SQL, NORMALIZE_ITEMS_SQL)
    from harvestkit.sources.json_listings import SCAN_OFFSET_LISTING_SQL
    entity = ("sink_id, source_id, source_uri, parent_sink_id, container_sink_id, container_name, "
              "variant, media_type, full_text, elements, images")
    # Winning valid entity per sink_id of the whole library harvest, with its fetch time.
    batch = f"""(
WITH l AS ({SCAN_OFFSET_LISTING_SQL}),
r AS (SELECT uri, response_id, fetched_at FROM library_docs
      QUALIFY row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, response_id DESC) = 1),
e AS (SELECT response_id, {entity} FROM ({NORMALIZE_ITEMS_SQL}) a
      UNION ALL SELECT response_id, {entity} FROM ({NORMALIZE_COLLECTIONS_SQL}) b
      UNION ALL SELECT response_id, {entity} FROM ({NORMALIZE_AGENTS_SQL}) c),
s AS (SELECT harvest_key, CASE WHEN max_entities >= 1 THEN max_entities END AS cap FROM harvest_runs
      QUALIFY row_number() OVER (PARTITION BY harvest_key ORDER BY requested_at DESC, max_entities DESC,
                                 threads DESC) = 1),
x AS (SELECT l.harvest_key, l.seq, l.position, r.response_id, r.fetched_at,
             row_number() OVER (PARTITION BY l.harvest_key ORDER BY l.seq, l."offset", l.position) AS n
      FROM l LEFT JOIN r USING (uri))
SELECT x.harvest_key, x.fetched_at, e.*, 'library' AS service_key
FROM x LEFT JOIN s USING (harvest_key) JOIN e ON e.response_id = x.response_id
WHERE s.cap IS NULL OR x.n <= s.cap
QUALIFY row_number() OVER (PARTITION BY e.sink_id ORDER BY x.fetched_at DESC, x.response_id DESC,
                           x.position DESC, x.harvest_key DESC) = 1)"""
    harvest = f"""
SELECT sink_id, harvest_key, source_id, source_uri, variant, media_type, full_text, container_sink_id,
       parent_sink_id, elements, images
FROM {batch} b"""
    upsert = f"""
WITH b AS {batch}
SELECT sink_id, harvest_key, variant, source_uri, elements, images, fetched_at AS updated_at FROM b
UNION ALL
SELECT sink_id, harvest_key, variant, source_uri, elements, images, updated_at FROM catalog c
WHERE sink_id NOT IN (SELECT sink_id FROM b)"""
    changes = f"""
WITH b AS {batch}
SELECT b.sink_id,
  CASE WHEN c.sink_id IS NULL THEN 'new'
       WHEN b.variant IS NOT DISTINCT FROM c.variant AND b.source_uri IS NOT DISTINCT FROM c.source_uri
        AND b.container_sink_id IS NOT DISTINCT FROM c.container_sink_id
        AND b.parent_sink_id IS NOT DISTINCT FROM c.parent_sink_id
        AND b.full_text IS NOT DISTINCT FROM c.full_text
        AND list_sort(list_distinct(b.elements)) IS NOT DISTINCT FROM list_sort(list_distinct(c.elements))
        AND list_sort(list_distinct(b.images)) IS NOT DISTINCT FROM list_sort(list_distinct(c.images))
       THEN 'unchanged' ELSE 'changed' END AS change
FROM b LEFT JOIN catalog c USING (sink_id)"""
    # Catalogue library entities unseen by the latest full library run (no cap applied).
    stale = f"""
WITH l AS ({SCAN_OFFSET_LISTING_SQL}),
r AS (SELECT uri, response_id FROM library_docs
      QUALIFY row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, response_id DESC) = 1),
e AS (SELECT response_id, sink_id FROM ({NORMALIZE_ITEMS_SQL}) a
      UNION ALL SELECT response_id, sink_id FROM ({NORMALIZE_COLLECTIONS_SQL}) b
      UNION ALL SELECT response_id, sink_id FROM ({NORMALIZE_AGENTS_SQL}) c),
s AS (SELECT * FROM harvest_runs
      QUALIFY row_number() OVER (PARTITION BY harvest_key ORDER BY requested_at DESC, max_entities DESC,
                                 threads DESC) = 1),
latest AS (SELECT harvest_key FROM s WHERE service_key = 'library' AND since IS NULL
           ORDER BY requested_at DESC, harvest_key DESC LIMIT 1),
seen AS (SELECT e.sink_id FROM l JOIN latest USING (harvest_key) JOIN r USING (uri)
         JOIN e ON e.response_id = r.response_id)
SELECT sink_id, harvest_key, updated_at FROM catalog
WHERE service_key = 'library' AND sink_id NOT IN (SELECT sink_id FROM seen)"""
    return {"harvest": harvest, "upsert": upsert, "changes": changes, "stale": stale}


_LIBRARY_SQL = _library_sql()
HARVEST_LIBRARY_SQL = _LIBRARY_SQL["harvest"]
UPSERT_LIBRARY_HARVEST_SQL = _LIBRARY_SQL["upsert"]
LIBRARY_CATALOG_CHANGES_SQL = _LIBRARY_SQL["changes"]
STALE_LIBRARY_ENTRIES_SQL = _LIBRARY_SQL["stale"]


def _harvest_books_sql() -> str:
    from harvestkit.operators.books import NORMALIZE_BOOKS_SQL
    from harvestkit.sources.json_listings import SCAN_PAGED_JSON_SQL
    return f"""
WITH sc AS ({SCAN_PAGED_JSON_SQL}),
s AS (SELECT harvest_key, CASE WHEN max_entities >= 1 THEN max_entities END AS cap FROM harvest_runs
      QUALIFY row_number() OVER (PARTITION BY harvest_key ORDER BY requested_at DESC, max_entities DESC,
                                 threads DESC) = 1),
ranked AS (SELECT sc.*, row_number() OVER (PARTITION BY harvest_key ORDER BY seq, page_id) AS n FROM sc),
kept AS (SELECT r.* FROM ranked r LEFT JOIN s USING (harvest_key) WHERE s.cap IS NULL OR r.n <= s.cap),
nb AS ({NORMALIZE_BOOKS_SQL}),
j AS (SELECT nb.*, k.page_id, k.position, p.fetched_at
      FROM nb JOIN kept k USING (harvest_key, seq) JOIN book_pages p ON p.page_id = k.page_id)
SELECT sink_id, harvest_key, source_id, source_uri, variant, media_type, full_text, container_sink_id,
       parent_sink_id, elements, images
FROM j
QUALIFY row_number() OVER (PARTITION BY sink_id ORDER BY fetched_at DESC, page_id DESC, position DESC,
                           harvest_key DESC) = 1"""


HARVEST_BOOKS_SQL = _harvest_books_sql()


def _harvest_datasets_sql() -> str:
    from harvestkit.operators.datasets import NORMALIZE_DATASETS_SQL
    from harvestkit.sources.json_listings import SCAN_INDEX_LISTING_SQL
    return f"""
WITH l AS ({SCAN_INDEX_LISTING_SQL}),
r AS (SELECT uri, response_id, fetched_at FROM dataset_docs
      WHERE status = 200 AND NOT regexp_matches(uri, '^[^?#]*/datasets([?#].*)?$')
      QUALIFY row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, response_id DESC) = 1),
n AS ({NORMALIZE_DATASETS_SQL}),
j AS (SELECT l.harvest_key, l.position, r.response_id, r.fetched_at, n.sink_id, n.source_id, n.source_uri,
             n.variant, n.media_type, n.full_text, n.container_sink_id, n.parent_sink_id, n.elements, n.images
      FROM l JOIN r ON r.uri = l.url JOIN n ON n.response_id = r.response_id)
SELECT sink_id, harvest_key, source_id, source_uri, variant, media_type, full_text, container_sink_id,
       parent_sink_id, elements, images
FROM j
QUALIFY row_number() OVER (PARTITION BY sink_id ORDER BY fetched_at DESC, response_id DESC, position DESC,
                           harvest_key DESC) = 1"""


HARVEST_DATASETS_SQL = _harvest_datasets_sql()
