"""Catalogue and harvest profiles: element statistics, collection sizes, change
classes, stale entries, refetched URIs and missing neighbour pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestkit.operators.sinks import CATALOG_COLUMNS


def element_value_profile(catalog: DataFrame) -> DataFrame:
    """Per (service_key, element name): entities carrying it, distinct values, occurrences."""
    e = catalog.select("service_key", "sink_id", F.explode("elements").alias("e")).select(
        "service_key", "sink_id", F.col("e.name").alias("name"), F.col("e.value").alias("value"))
    return e.groupBy("service_key", "name").agg(
        F.countDistinct("sink_id").alias("entities"),
        F.countDistinct("value").alias("values"),
        F.count(F.lit(1)).alias("occurrences"))


def collection_sizes(items: DataFrame) -> DataFrame:
    """Items, files and items with text per container (null container is a row of its own).

    ``items`` holds one row per item sink_id. A dominant collection is one
    group; the aggregation is partial per task, so it costs no more than any
    other group.
    """
    return items.groupBy("container_sink_id").agg(
        F.countDistinct("sink_id").alias("items"),
        F.countDistinct(F.when(F.col("variant") == "FILE", F.col("sink_id"))).alias("files"),
        F.countDistinct(F.when(F.coalesce(F.col("full_text"), F.lit("")) != "",
                               F.col("sink_id"))).alias("with_text"))


def _as_set(c):
    return F.array_sort(F.array_distinct(F.coalesce(c, F.array())))


def catalog_changes(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify each batch sink_id as new, changed or unchanged against the catalogue."""
    fields = ["variant", "source_uri", "container_sink_id", "parent_sink_id", "full_text"]
    cat = catalog.select("sink_id", *[F.col(f).alias(f"c_{f}") for f in fields],
                         _as_set(F.col("elements")).alias("c_elements"),
                         _as_set(F.col("images")).alias("c_images"), F.lit(True).alias("_in_cat"))
    b = batch.select("sink_id", *fields, _as_set(F.col("elements")).alias("elements"),
                     _as_set(F.col("images")).alias("images"))
    j = b.join(cat, "sink_id", "left")
    same = None
    for f in fields + ["elements", "images"]:
        eq = F.col(f).eqNullSafe(F.col(f"c_{f}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_in_cat").isNull(), "new").when(same, "unchanged").otherwise("changed"))
    return j.select("sink_id", change.alias("change"))


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entities added, replaced, untouched and removed per service between two catalogue snapshots.

    Entities are the same if all their columns are, elements and images as
    sets. Only digests of them are shuffled.
    """
    def digests(table: DataFrame, key: str, content: str) -> DataFrame:
        plain = [c for c in CATALOG_COLUMNS if c not in ("elements", "images", "updated_at")]
        row = F.struct(*plain, F.unix_micros("updated_at").alias("updated_at"),
                       _as_set(F.col("elements")).alias("elements"), _as_set(F.col("images")).alias("images"))
        return table.select("sink_id", F.col("service_key").alias(key), F.sha2(F.to_json(row), 256).alias(content))

    both = digests(after, "key", "now").join(digests(before, "old_key", "was"), "sink_id", "full")
    return both.groupBy(F.coalesce("key", "old_key").alias("service_key")).agg(
        F.count_if(F.col("was").isNull()).alias("added"), F.count_if(F.col("now") != F.col("was")).alias("replaced"),
        F.count_if(F.col("now") == F.col("was")).alias("untouched"), F.count_if(F.col("now").isNull()).alias("removed"))


def stale_catalog_entries(catalog: DataFrame, seen: DataFrame, service: str) -> DataFrame:
    """Catalogue entities of ``service`` whose sink_id is not in ``seen``. Nothing is deleted."""
    return (catalog.where(F.col("service_key") == service)
            .join(seen.select("sink_id").distinct(), "sink_id", "left_anti")
            .select("sink_id", "harvest_key", "updated_at"))


def refetched_uris(responses: DataFrame) -> DataFrame:
    """Detail URIs fetched more than once, per source table, and whether the payload changed.

    ``responses`` has ``source_table, uri, harvest_key, status, body,
    fetched_at``. Status-200 payloads are compared by their SHA-256 digests.
    """
    ok_body = F.when((F.col("status") == 200) & F.col("body").isNotNull(), F.sha2("body", 256))
    agg = responses.groupBy("source_table", "uri").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("harvest_key").alias("runs"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"),
        F.min(ok_body).alias("_lo"), F.max(ok_body).alias("_hi"))
    return agg.where(F.col("fetches") > 1).select(
        "source_table", "uri", "fetches", "runs", "first_at", "last_at",
        F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("changed"))


def newspaper_issue_gaps(pages: DataFrame) -> DataFrame:
    """Page ids named as previous or next page by harvested pages but never harvested.

    ``pages`` holds one valid newspaper entity per ``source_id``. Each page
    emits itself and the neighbours it names; one aggregation per page id
    then tells harvested pages from named-only ones, so ``pages`` (a parsed
    XML feed) is read once.
    """
    named = F.transform(
        F.filter("elements", lambda e: e["name"].isin("previousPageID", "nextPageID")),
        lambda e: F.struct(e["value"].alias("page_id"), F.lit(False).alias("harvested")))
    itself = F.array(F.struct(F.col("source_id").alias("page_id"), F.lit(True).alias("harvested")))
    rows = pages.select("source_id", F.explode(F.concat(itself, named)).alias("r"))
    per_page = rows.groupBy(F.col("r.page_id").alias("page_id")).agg(
        F.bool_or("r.harvested").alias("_harvested"),
        F.count_distinct(F.when(~F.col("r.harvested"), F.col("source_id"))).alias("referenced_by"))
    return (per_page.where(~F.col("_harvested") & (F.col("referenced_by") > 0))
            .select("page_id", F.col("referenced_by").cast("long")))


# DuckDB statements over the landed tables that state what the profiles return.
ELEMENT_VALUE_PROFILE_SQL = """
WITH e AS (SELECT service_key, sink_id, unnest(elements) AS e FROM catalog)
SELECT service_key, e.name AS name, count(DISTINCT sink_id) AS entities,
       count(DISTINCT e.value) AS "values", count(*) AS occurrences
FROM e GROUP BY service_key, e.name"""

REFETCHED_URIS_SQL = """
WITH r AS (
  SELECT 'library_docs' AS source_table, uri, harvest_key, status, body, fetched_at FROM library_docs
  UNION ALL SELECT 'dataset_docs', uri, harvest_key, status, body, fetched_at FROM dataset_docs
  UNION ALL SELECT 'newspaper_docs', uri, harvest_key, status, body, fetched_at FROM newspaper_docs)
SELECT source_table, uri, count(*) AS fetches, count(DISTINCT harvest_key) AS runs,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       coalesce(count(DISTINCT CASE WHEN status = 200 THEN body END) > 1, false) AS changed
FROM r GROUP BY source_table, uri HAVING count(*) > 1"""
