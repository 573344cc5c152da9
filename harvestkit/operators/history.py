"""Versions of harvested entities over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTENT = ["source_id", "source_uri", "variant", "parent_sink_id", "container_sink_id", "container_name",
           "media_type", "full_text"]


def content_digest() -> Column:
    """Digest of an entity's content; elements and images count as sets, and null differs from an empty text."""
    as_set = lambda c: F.array_sort(F.array_distinct(F.coalesce(F.col(c), F.array()))).alias(c)
    return F.sha2(F.to_json(F.struct(*CONTENT, as_set("elements"), as_set("images"))), 256)


def sightings(entities: DataFrame, rid: str, position: str | None = None) -> DataFrame:
    """Narrow rows of valid entities: when and in which response each ``sink_id`` was seen, and with what content."""
    at = F.col(position).cast("long") if position else F.lit(0).cast("long")
    return entities.where("valid").select("sink_id", "harvest_key", "fetched_at", F.col(rid).cast("long").alias("rid"),
                                          at.alias("position"), content_digest().alias("content"))


def entity_versions(seen: DataFrame) -> DataFrame:
    """Runs of equal content in the order of the :func:`sightings`, each with the time from and to which it held.

    A return to older content is a new version. Only digests are shuffled,
    never texts; one entity's sightings are ordered in one task.
    """
    in_order = Window.partitionBy("sink_id").orderBy("fetched_at", "rid", "position")
    first = F.coalesce(F.lag("content").over(in_order) != F.col("content"), F.lit(True))
    numbered = seen.withColumn("_new", first.cast("long")).withColumn("version", F.sum("_new").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.struct("fetched_at", "rid", "position")
    versions = numbered.groupBy("sink_id", "version").agg(
        F.min_by("harvest_key", start).alias("harvest_key"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("sightings"))
    following = Window.partitionBy("sink_id").orderBy("version")
    return versions.select("sink_id", "version", "harvest_key", "valid_from",
                           F.lead("valid_from").over(following).alias("valid_to"), "sightings")
