"""Run accounting jobs over the attempt log, run events and registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.operators import accounting as acc
from harvestkit.operators import reporting as rep
from harvestkit.operators.sinks import append_ledger, status_documents
from harvestkit.session import materialize_table
from harvestkit.sources.json_listings import (
    missing_pages, parse_book_pages, parse_library_pages, scan_book_pages, scan_dataset_index, scan_library_listing)
from harvestkit.sources.landed import read_table
from harvestkit.sources.manifests import scan_link_manifest
from harvestkit.sources.oai import oai_records, oai_sets, scan_oai


def _t(spark, root, name):
    return read_table(spark, root, name)


def dedupe_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The attempt log without repeated rows: one row per attempt, earliest logging kept."""
    return acc.dedupe_attempts(_t(spark, root, "attempts")).select(
        "attempt_id", "harvest_key", "seq", "ts", "logged_at", "sink_id", "outcome", "http_status")


def latest_run_settings(spark: SparkSession, root: str) -> DataFrame:
    """Settings of each run's latest registration."""
    return acc.latest_run_settings(_t(spark, root, "harvest_runs"))


def count_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded, failed and skipped attempts per run."""
    return acc.count_outcomes(_t(spark, root, "attempts"), _t(spark, root, "harvest_runs"))


def derive_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle of every run from its events."""
    return acc.derive_lifecycle(_t(spark, root, "harvest_runs"), _t(spark, root, "run_log"))


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Duration and attempts per second of each run."""
    return acc.run_throughput(_t(spark, root, "attempts"))


def open_failures(spark: SparkSession, root: str) -> DataFrame:
    """Records that must be harvested again: their newest attempt failed."""
    return acc.open_failures(_t(spark, root, "attempts"))


def uncovered_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods whose changes no finished run picked up, and where each service's next run must start."""
    runs = _t(spark, root, "harvest_runs")
    return acc.uncovered_periods(acc.latest_run_settings(runs), acc.derive_lifecycle(runs, _t(spark, root, "run_log")))


def pages_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages of books and of the library that each run still lacks, as ranges to request again."""
    books = missing_pages(parse_book_pages(_t(spark, root, "book_pages")), "page_no", by_offset=False)
    library = missing_pages(parse_library_pages(_t(spark, root, "library_pages")), "offset", by_offset=True)
    return books.select(F.lit("books").alias("listing"), "*").unionByName(library.select(F.lit("library").alias("listing"), "*"))


def late_attempts(spark: SparkSession, root: str, lag_seconds: int = 3600) -> DataFrame:
    """Runs with attempts logged more than ``lag_seconds`` after they happened."""
    return acc.late_attempts(_t(spark, root, "attempts"), lag_seconds)


def failures_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts and rates per service and error stage."""
    settings = acc.latest_run_settings(_t(spark, root, "harvest_runs"))
    return acc.failures_by_service(_t(spark, root, "attempts"), settings)


def limit_entities(spark: SparkSession, root: str) -> DataFrame:
    """Each run's first ``cap`` attempts by seq, with the cap of its latest registration."""
    settings = acc.latest_run_settings(_t(spark, root, "harvest_runs"))
    return acc.limit_entities(_t(spark, root, "attempts"), settings).select(
        "attempt_id", "harvest_key", "seq", "outcome")


def recent_messages(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Each run's newest ``k`` messages, oldest first."""
    return acc.recent_messages(_t(spark, root, "attempts"), _t(spark, root, "run_log"), k)


def run_error_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Failures of each run by error kind, with a sample message."""
    return acc.run_error_kinds(_t(spark, root, "attempts"))


def export_error_report(spark: SparkSession, root: str) -> DataFrame:
    """One text report per failed attempt."""
    return acc.error_reports(_t(spark, root, "attempts"))


def reported_counts(spark: SparkSession, root: str) -> DataFrame:
    """Advertised count of every registered run, from each service's listings."""
    settings = acc.latest_run_settings(_t(spark, root, "harvest_runs"))
    return rep.count_reported(settings, {
        "books": rep.reported_books(_t(spark, root, "book_pages")),
        "library": rep.reported_library(_t(spark, root, "library_pages")),
        "datasets": rep.reported_datasets(_t(spark, root, "dataset_docs")),
        "newspapers": rep.reported_newspapers(_t(spark, root, "newspaper_manifests")),
        "repository": rep.reported_repository_pages(_t(spark, root, "oai_pages")),
    })


def count_reported(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the number of entities its source advertised, or -1."""
    return reported_counts(spark, root)


def listing_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the advertised count against the rows its listing named."""
    books, _ = scan_book_pages(_t(spark, root, "book_pages"))
    library, _ = scan_library_listing(_t(spark, root, "library_pages"))
    datasets, _ = scan_dataset_index(_t(spark, root, "dataset_docs"))
    links, _ = scan_link_manifest(_t(spark, root, "newspaper_manifests"))
    scanned = scan_oai(_t(spark, root, "oai_pages"))
    listed = (books.select("harvest_key", F.col("record_id").cast("string").alias("item"))
              .unionByName(library.select("harvest_key", F.col("uri").alias("item")))
              .unionByName(datasets.select("harvest_key", F.col("url").alias("item")))
              .unionByName(links.select("harvest_key", F.col("link").alias("item")))
              .unionByName(oai_records(scanned).where(F.col("identifier").isNotNull()).select(
                  "harvest_key", F.concat(F.lit("record:"), "identifier").alias("item")))
              .unionByName(oai_sets(scanned).select(
                  "harvest_key", F.concat(F.lit("set:"), "spec").alias("item"))))
    return rep.listing_shortfall(reported_counts(spark, root), listed)


def harvest_progress(spark: SparkSession, root: str, every: int = 25) -> DataFrame:
    """Progress checkpoints of every run: counts and percent of the advertised total."""
    return acc.harvest_progress(_t(spark, root, "attempts"), reported_counts(spark, root),
                                _t(spark, root, "harvest_runs"), every)


def reconcile_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Final counts of each run with unseen expected records added to its failures."""
    runs = _t(spark, root, "harvest_runs")
    return acc.reconcile_harvest(
        acc.latest_run_settings(runs), reported_counts(spark, root),
        acc.count_outcomes(_t(spark, root, "attempts"), runs),
        acc.derive_lifecycle(runs, _t(spark, root, "run_log")))


def harvest_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of every run: lifecycle, advertised count, reconciled counts and messages."""
    rec = reconcile_harvest(spark, root)
    msgs = acc.recent_messages(_t(spark, root, "attempts"), _t(spark, root, "run_log"))
    keys = acc.run_keys(_t(spark, root, "harvest_runs"), _t(spark, root, "attempts"),
                        _t(spark, root, "run_log"))
    return (keys.join(rec, "harvest_key", "left").join(msgs, "harvest_key", "left")
            .select("harvest_key", F.coalesce("lifecycle", F.lit("NEW")).alias("lifecycle"),
                    F.coalesce("num_reported", F.lit(-1)).cast("long").alias("num_reported"),
                    F.coalesce("num_succeeded", F.lit(0)).cast("long").alias("num_succeeded"),
                    F.coalesce("num_failed", F.lit(0)).cast("long").alias("num_failed"),
                    F.coalesce("messages", F.array().cast("array<string>")).alias("messages")))


def export_harvest_status(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Status document of every run for the sink; also appended to the Parquet folder ``ledger``, if given."""
    documents = status_documents(harvest_status(spark, root))
    if ledger is not None:
        documents = materialize_table(documents, "status")
        append_ledger(documents, ledger)
    return documents
