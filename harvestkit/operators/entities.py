"""Entity-level steps shared by every source.

An entity row carries ``sink_id, source_id, source_uri, parent_sink_id,
container_sink_id, container_name, variant, media_type, full_text, elements,
images``. Elements are ``(name, value)`` pairs that may repeat a name; images
are ``(uri, crop, size, master)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.functions.elements import distinct_sorted, empty_images, element
from harvestkit.functions.text import slug
from harvestkit.schemas import ELEMENTS_DDL, ENTITY_FIELDS, IMAGES_DDL, VARIANTS


def entity_columns(sink_id: Column, source_id: Column, source_uri: Column | None = None,
                   variant: str | Column = "UNKNOWN", elements: Column | None = None,
                   images: Column | None = None, parent_sink_id: Column | None = None,
                   container_sink_id: Column | None = None,
                   container_name: Column | None = None, media_type: Column | None = None,
                   full_text: Column | None = None) -> list[Column]:
    """The eleven entity columns, typed, in the standard order."""
    null = F.lit(None).cast("string")
    return [
        sink_id.cast("string").alias("sink_id"),
        source_id.cast("string").alias("source_id"),
        (null if source_uri is None else source_uri.cast("string")).alias("source_uri"),
        (null if parent_sink_id is None else parent_sink_id).alias("parent_sink_id"),
        (null if container_sink_id is None else container_sink_id).alias("container_sink_id"),
        (null if container_name is None else container_name).alias("container_name"),
        (F.lit(variant) if isinstance(variant, str) else variant).alias("variant"),
        (null if media_type is None else media_type).alias("media_type"),
        (null if full_text is None else full_text).alias("full_text"),
        (F.array().cast(ELEMENTS_DDL) if elements is None
         else distinct_sorted(elements)).alias("elements"),
        (empty_images() if images is None else images.cast(IMAGES_DDL)).alias("images"),
    ]


def distinct_elements(df: DataFrame, col: str = "elements") -> DataFrame:
    """Make ``col`` a distinct, sorted set of pairs and count the dropped repeats.

    Adds ``n_removed``; a null array becomes empty. Runs row by row with
    higher-order functions: no shuffle.
    """
    arr = F.coalesce(F.col(col), F.array().cast(ELEMENTS_DDL))
    return (df.withColumn("_n_in", F.size(arr))
            .withColumn(col, F.array_sort(F.array_distinct(arr)))
            .withColumn("n_removed", (F.col("_n_in") - F.size(col)).cast("int"))
            .drop("_n_in"))


def distinct_images(df: DataFrame, col: str = "images") -> DataFrame:
    """Drop images whose URI equals an earlier image's URI; order is kept.

    The first image with a URI keeps its crop, size and master flag.
    """
    arr = F.coalesce(F.col(col), F.array().cast(IMAGES_DDL))
    uris = F.transform(arr, lambda x: x["uri"])
    kept = F.filter(arr, lambda img, i: ~F.exists(
        F.slice(uris, 1, i), lambda u: u.eqNullSafe(img["uri"])))
    return df.withColumn(col, F.when(F.size(arr) <= 1, arr).otherwise(kept))


# Sink key schemes: book key-id, slug key-slug(id), page idnc-id with '.' as '_',
# library dls-id, agent dls-entity-id.
SINK_SCHEMES = ("book", "slug", "page", "library", "agent")


def sink_id_for(scheme: str | Column, key: Column, source_id: Column) -> Column:
    """Stable, URI-safe catalogue key of ``source_id`` under ``scheme``."""
    s = F.lit(scheme) if isinstance(scheme, str) else scheme
    sid = source_id.cast("string")
    built = (F.when(s == "book", F.concat(key, F.lit("-"), sid))
             .when(s == "slug", F.concat(key, F.lit("-"), slug(sid)))
             .when(s == "page", F.concat(F.lit("idnc-"), F.translate(sid, ".", "_")))
             .when(s == "library", F.concat(F.lit("dls-"), sid))
             .when(s == "agent", F.concat(F.lit("dls-entity-"), sid)))
    return F.when(sid.isNotNull() & (sid != ""), built)


def broken_rules(service_key: Column, sink_id: Column, source_id: Column,
                 source_uri: Column | None = None) -> Column:
    """Names of the required identity fields that are null or empty, in order."""
    def bad(c):
        return c.isNull() | (c == "")
    checks = [("service_key", service_key), ("sink_id", sink_id), ("source_id", source_id)]
    if source_uri is not None:
        checks.append(("source_uri", source_uri))
    return F.array_compact(F.array(*[F.when(bad(c), F.lit(n)) for n, c in checks]))


def validate_entities(df: DataFrame, service_key: Column | str = "service_key",
                      require_uri: bool = False) -> DataFrame:
    """Add ``broken`` (failed required fields) and ``valid`` (nothing broken)."""
    sk = F.col(service_key) if isinstance(service_key, str) else service_key
    rules = broken_rules(sk, F.col("sink_id"), F.col("source_id"),
                         F.col("source_uri") if require_uri else None)
    return df.withColumn("broken", rules).withColumn("valid", F.size("broken") == 0)


def entities_from_table(df: DataFrame, service_key: str, mapping: dict[str, str],
                        element_columns: list[str]) -> DataFrame:
    """Build entities from any table.

    ``mapping`` maps entity fields (``source_id``, ``source_uri``, ``variant``,
    ``container_name``, ``parent_sink_id``, ``container_sink_id``,
    ``media_type``, ``full_text``) to columns of ``df``. Each of
    ``element_columns`` with a non-null value gives an element named as the
    column, uncleaned. ``sink_id`` is ``service_key-source_id``; an unknown
    variant becomes ``UNKNOWN``. Adds ``service_key``, ``broken`` and
    ``valid``; all four identity fields are required.
    """
    def mapped(field):
        c = mapping.get(field)
        return None if c is None else F.col(c).cast("string")

    source_id = mapped("source_id")
    variant_in = mapped("variant")
    variant = (F.lit("UNKNOWN") if variant_in is None
               else F.when(variant_in.isin(*VARIANTS), variant_in).otherwise(F.lit("UNKNOWN")))
    elements = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull(), element(c, F.col(c).cast("string")))
        for c in element_columns])) if element_columns else None
    key = F.lit(service_key)
    sink = F.when(source_id.isNotNull(), F.concat(key, F.lit("-"), source_id))
    cols = entity_columns(sink, source_id, mapped("source_uri"), variant,
                          elements,
                          None, mapped("parent_sink_id"), mapped("container_sink_id"),
                          mapped("container_name"), mapped("media_type"), mapped("full_text"))
    out = df.select(key.alias("service_key"), *cols)
    return validate_entities(out, "service_key", require_uri=True)


__all__ = ["ENTITY_FIELDS", "entity_columns", "distinct_elements", "distinct_images",
           "sink_id_for", "validate_entities", "entities_from_table"]


# ---- DuckDB statements over the catalogue table, stating what the steps return ----

DISTINCT_ELEMENTS_SQL = """
SELECT sink_id, list_sort(list_distinct(coalesce(elements, []))) AS elements,
       (len(coalesce(elements, [])) - len(list_distinct(coalesce(elements, []))))::INT AS n_removed
FROM catalog"""

DISTINCT_IMAGES_SQL = """
SELECT sink_id, list_filter(coalesce(images, []), lambda x, i: NOT coalesce(list_bool_or(
         list_transform(list_slice(images, 1, i - 1), lambda y: y.uri IS NOT DISTINCT FROM x.uri)),
         false)) AS images
FROM catalog"""

# The catalogue through entities_from_table with service key "catalog", the
# four identity columns mapped to themselves and media_type, full_text as
# element columns (valid rows only).
ENTITIES_FROM_CATALOG_SQL = """
SELECT 'catalog-' || source_id AS sink_id, source_id, source_uri,
  CASE WHEN variant IN ('BOOK', 'COLLECTION', 'DATA_SET', 'ENTITY', 'FILE', 'ITEM', 'NEWSPAPER_PAGE',
                        'PAPER', 'UNKNOWN') THEN variant ELSE 'UNKNOWN' END AS variant,
  container_name,
  list_sort(list_distinct(list_filter([
    CASE WHEN media_type IS NOT NULL THEN {'name': 'media_type', 'value': media_type} END,
    CASE WHEN full_text IS NOT NULL THEN {'name': 'full_text', 'value': full_text} END],
    lambda x: x IS NOT NULL))) AS elements
FROM catalog
WHERE coalesce(source_id, '') <> '' AND coalesce(source_uri, '') <> ''"""

# Catalogue rows that entities_from_table (as above) quarantines, with the rules broken.
ENTITIES_FROM_CATALOG_REJECTS_SQL = """
SELECT source_id, list_filter([
    CASE WHEN source_id IS NULL THEN 'sink_id' END,
    CASE WHEN coalesce(source_id, '') = '' THEN 'source_id' END,
    CASE WHEN coalesce(source_uri, '') = '' THEN 'source_uri' END], lambda x: x IS NOT NULL) AS broken
FROM catalog
WHERE coalesce(source_id, '') = '' OR coalesce(source_uri, '') = ''"""
