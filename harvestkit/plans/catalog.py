"""Jobs over the catalogue table and the whole-harvest entry points."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.operators import accounting as acc
from harvestkit.operators import entities as ent
from harvestkit.operators import profiles
from harvestkit.operators.delivery import settle_deliveries
from harvestkit.operators.sinks import append_ledger, sink_documents, write_snapshot
from harvestkit.plans import harvests as hv
from harvestkit.plans import runs
from harvestkit.session import materialize_table
from harvestkit.sources.landed import read_table


def _catalog(spark, root):
    return read_table(spark, root, "catalog")


def distinct_elements(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue entity's elements as a distinct, sorted set, with repeats counted."""
    return ent.distinct_elements(_catalog(spark, root).select("sink_id", "elements")).select(
        "sink_id", "elements", "n_removed")


def distinct_images(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue entity's images, distinct by URI, first one kept."""
    return ent.distinct_images(_catalog(spark, root).select("sink_id", "images")).select(
        "sink_id", "images")


def element_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Entities, distinct values and occurrences per service and element name."""
    return profiles.element_value_profile(_catalog(spark, root))


def catalog_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed per service from the older catalogue snapshot to the current one."""
    return profiles.snapshot_diff(read_table(spark, root, "catalog_before"), _catalog(spark, root))


def export_sink_documents(spark: SparkSession, root: str) -> DataFrame:
    """The sink's JSON document of every catalogue entity."""
    return sink_documents(_catalog(spark, root))


def deliver_entities(spark: SparkSession, root: str) -> DataFrame:
    """What became of every catalogue document that was sent to the sink, from the sink's recorded answers."""
    return settle_deliveries(_catalog(spark, root), read_table(spark, root, "sink_responses"))


def entities_from_table(spark: SparkSession, root: str, service_key: str = "catalog") -> DataFrame:
    """Generic entities built from the catalogue table by a column mapping (valid ones)."""
    mapping = {"source_id": "source_id", "source_uri": "source_uri", "variant": "variant",
               "container_name": "container_name"}
    out = ent.entities_from_table(_catalog(spark, root), service_key, mapping,
                                  ["media_type", "full_text"])
    return out.where("valid").select("sink_id", "source_id", "source_uri", "variant",
                                     "container_name", "elements")


def entities_from_table_rejects(spark: SparkSession, root: str, service_key: str = "catalog") -> DataFrame:
    """Catalogue rows that break a required field, naming the rules broken."""
    mapping = {"source_id": "source_id", "source_uri": "source_uri", "variant": "variant",
               "container_name": "container_name"}
    out = ent.entities_from_table(_catalog(spark, root), service_key, mapping,
                                  ["media_type", "full_text"])
    return out.where(~F.col("valid")).select("source_id", "broken")


def service_status(spark: SparkSession, root: str, *services: str) -> tuple[DataFrame, DataFrame]:
    """Status and error reports of all runs of ``services``."""
    settings = acc.latest_run_settings(read_table(spark, root, "harvest_runs")).where(F.col("service_key").isin(*services))
    own = materialize_table(settings.select("harvest_key"), "runs")
    return (runs.harvest_status(spark, root).join(own, "harvest_key", "left_semi"),
            runs.export_error_report(spark, root).join(own, "harvest_key", "left_semi"))


def _entities(spark: SparkSession, root: str, service: str, result: hv.HarvestResult, out_dir: str | None) -> DataFrame:
    """The harvest's entities; with ``out_dir``, everything that the harvest leaves behind is written there too."""
    if out_dir is not None:
        result = replace(result, entities=materialize_table(result.entities, service))
        result.write(out_dir, _catalog(spark, root), *service_status(spark, root, service))
    return result.entities.select(*hv.ENTITY_OUT)


def harvest_books(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole book harvest: one validated, capped entity per sink_id.

    Like the other harvests, it writes a new catalogue snapshot, the rejects,
    the status of its runs and their error reports under ``out_dir``, if given.
    """
    return _entities(spark, root, "books", hv.harvest_books(spark, root), out_dir)


def harvest_library(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole library harvest: one entity per sink_id."""
    return _entities(spark, root, "library", hv.harvest_library(spark, root), out_dir)


def harvest_datasets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole dataset harvest: one entity per sink_id."""
    return _entities(spark, root, "datasets", hv.harvest_datasets(spark, root), out_dir)


def harvest_repository(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole repository harvest: one entity per sink_id."""
    return _entities(spark, root, "repository", hv.harvest_repository(spark, root), out_dir)


def harvest_newspapers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole newspaper harvest: one entity per sink_id; runs with an unfinished manifest get a fatal event."""
    return _entities(spark, root, "newspapers", hv.harvest_newspapers(spark, root), out_dir)


def harvest_all_sources(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One catalogue snapshot after harvesting all five sources; written under ``out_dir`` with all runs' status, if given."""
    merged = hv.harvest_all_sources(spark, root)
    if out_dir is not None:
        merged = spark.read.parquet(write_snapshot(merged, out_dir, "catalog"))
        append_ledger(runs.harvest_status(spark, root), f"{out_dir}/status")
    return merged.select("sink_id", "service_key", "variant", "elements", "images")
