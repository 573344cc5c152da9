"""What becomes of every record that a listing names, in a dry run or in a run into a sink.

Every listed record gets exactly one outcome: ``succeeded`` if its harvest
makes a valid entity of it, ``skipped`` for test datasets, and
``source_error`` with a reason for all others. A run with a start date or a
record limit also has ``older`` and ``beyond_cap`` records, and the sink may
turn a success into a ``sink_error``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.functions.text import parse_instant
from harvestkit.operators import accounting as acc
from harvestkit.operators.books import normalize_books
from harvestkit.operators.datasets import normalize_datasets
from harvestkit.operators.entities import validate_entities
from harvestkit.operators.ranking import rank_in_groups
from harvestkit.operators.sinks import append_ledger, document_json, write_snapshot
from harvestkit.plans import harvests as hv
from harvestkit.session import materialize_table
from harvestkit.sources.json_listings import scan_book_pages
from harvestkit.sources.landed import read_table
from harvestkit.sources.manifests import scan_link_manifest

OUTCOME = ["service_key", "harvest_key", "record", "outcome", "sink_id", "reason"]

#: Takes documents (id, harvest_key, json) and returns id, harvest_key, outcome, http_status, error, ts and closes_run
#: for each, as :func:`harvestkit.operators.sinks.deliver_entities` does.
Sink = Callable[[DataFrame], DataFrame]


def _place(*columns: str) -> Column:
    """A record's place in its run's listing; smaller ones come first."""
    padded = [F.col(c).cast("long") for c in columns] + [F.lit(0).cast("long")] * (3 - len(columns))
    return F.struct(*[c.alias(name) for c, name in zip(padded, "abc")]).alias("place")


def _row(service: str, record: Column, outcome: Column, sink_id: Column, reason: Column, place: Column,
         modified: Column | None = None, dated: bool = False, document: Column | None = None) -> list[Column]:
    return [F.lit(service).alias("service_key"), F.col("harvest_key"), record.cast("string").alias("record"), outcome.alias("outcome"),
            sink_id.alias("sink_id"), reason.alias("reason"), place,
            (F.lit(None) if modified is None else modified).cast("timestamp").alias("modified"), F.lit(dated).alias("dated"),
            (F.lit(None) if document is None else document).cast("string").alias("document")]


def _judged(entities: DataFrame, service: str, record: str, place: Column, modified: Column | None = None, dated: bool = False) -> DataFrame:
    """Outcomes of normalised entities, valid or not; ``record`` names the column that identifies them."""
    valid = F.col("valid")
    return entities.select(_row(
        service, F.col(record), F.when(valid, "succeeded").otherwise("source_error"), F.when(valid, F.col("sink_id")),
        F.when(~valid, F.array_join("broken", "; ")), place, modified, dated, F.when(valid, document_json())))


def _without_entity(listed: DataFrame, service: str, record: str, outcome: str, reason: Column, place: Column,
                    modified: Column | None = None) -> DataFrame:
    return listed.select(_row(service, F.col(record), F.lit(outcome), F.lit(None).cast("string"), reason, place, modified))


def listed_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed record of any source, repeats kept: ``OUTCOME`` and what a run needs to choose and deliver.

    ``place`` orders the records of a run as listed. ``modified`` is when the
    record last changed; if ``dated``, one without a readable date counts as
    old. ``document`` is what the sink gets.
    """
    books, _ = scan_book_pages(read_table(spark, root, "book_pages"))
    books = books.withColumn("modified", parse_instant(F.try_variant_get(F.try_parse_json("record"), "$.updated_at", "string")))
    entities = normalize_books(books.select("harvest_key", "seq", "page_id", "modified", "record", "record_id")).withColumn(
        "service_key", F.lit("books"))
    datasets, _ = hv.listed_datasets(spark, root)
    _, sets, papers = hv.repository_feed(spark, root, incremental=False)
    pages, fatal = hv.newspaper_entities(spark, root)
    links, _ = scan_link_manifest(read_table(spark, root, "newspaper_manifests"))
    papers = papers.where("identifier is not null").withColumn("kind", F.lit(1))
    modified, listing = F.col("modified"), _place("seq", "page_id")
    return reduce(DataFrame.unionByName, [
        _judged(validate_entities(entities), "books", "source_id", listing, modified),
        _without_entity(books.where("record_id is null"), "books", "record_id", "source_error", F.lit("record without integer id"),
                        listing, modified),
        _judged(hv.library_entities(spark, root), "library", "uri", _place("seq", "offset", "position"), modified),
        _judged(normalize_datasets(datasets), "datasets", "uri", _place("seq", "position")),
        _without_entity(datasets.where("disposition = 'skipped'"), "datasets", "uri", "skipped", F.lit("test record"),
                        _place("seq", "position")),
        _judged(sets.withColumn("kind", F.lit(0)), "repository", "source_id", _place("kind", "position")),
        _judged(papers, "repository", "identifier", _place("kind", "position"), parse_instant(F.col("datestamp")), dated=True),
        _judged(pages, "newspapers", "uri", _place("position", "place")),
        _without_entity(links.join(fatal, "harvest_key"), "newspapers", "link", "source_error",
                        F.concat(F.lit("run failed: "), "reason"), _place("manifest_id", "place")),
    ])


def plan_runs(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Apply each run's start date and record limit to its :func:`listed_records`.

    ``settings`` has ``harvest_key, since, cap``; runs without a row have
    neither. Records from before ``since`` become ``older``. Of those that are
    then tried, failures included, the ones after the first ``cap`` become
    ``beyond_cap``. Only runs with a limit are ranked, on narrow rows.
    """
    seconds = lambda c: F.floor(F.unix_micros(c) / 1_000_000)
    older = F.when(F.col("dated"), F.col("modified").isNull() | (F.col("modified") < F.col("since"))).otherwise(
        F.coalesce(seconds(F.col("modified")) < seconds(F.col("since")), F.lit(False)))
    dated = records.join(settings.select("harvest_key", "since", "cap"), "harvest_key", "left").withColumn(
        "outcome", F.when(F.col("since").isNotNull() & older, "older").otherwise(F.col("outcome")))
    planned = materialize_table(dated.select(*[c for c in records.columns if c not in ("modified", "dated")], "cap"), "records")
    tried = F.col("outcome").isin("succeeded", "source_error")
    last = rank_in_groups(planned.where(F.col("cap").isNotNull() & tried).select("harvest_key", "place", "cap"), "harvest_key", ["place"]).where(
        "n = cap").select("harvest_key", F.col("place").alias("last"))
    beyond = F.coalesce(tried & (F.col("place") > F.col("last")), F.lit(False))
    return planned.join(last, "harvest_key", "left").withColumn(
        "outcome", F.when(beyond, "beyond_cap").otherwise(F.col("outcome"))).drop("last", "cap")


def run_settings(spark: SparkSession, root: str, since: str | None = None, max_entities: int | None = None) -> DataFrame:
    """Start date and limit of every registered run; ``since`` and ``max_entities`` (below 1: none) replace those of all runs."""
    settings = acc.latest_run_settings(read_table(spark, root, "harvest_runs"))
    if since is not None:
        settings = settings.withColumn("since", F.lit(since).cast("timestamp"))
    if max_entities is not None:
        settings = settings.withColumn("cap", F.lit(max_entities if max_entities >= 1 else None).cast("long"))
    return settings


def count_run_outcomes(outcomes: DataFrame, settings: DataFrame) -> DataFrame:
    """Number of listed records per run and outcome; registered runs that list nothing have zeros."""
    is_one = lambda *names: F.count_if(F.col("outcome").isin(*names))
    counts = outcomes.groupBy("harvest_key").agg(
        F.count("*").alias("listed"), is_one("older").alias("older"), is_one("skipped").alias("skipped"),
        is_one("succeeded").alias("succeeded"), is_one("source_error", "sink_error").alias("failed"), is_one("beyond_cap").alias("beyond_cap"))
    return settings.select("harvest_key").distinct().join(counts, "harvest_key", "full").select(
        "harvest_key", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts.columns[1:]])


def deliver_planned(planned: DataFrame, sink: Sink, ledger: str, slices: int = 8) -> DataFrame:
    """Send the documents of all ``succeeded`` records to ``sink`` and return the records with the sink's outcome.

    Documents go in ``slices``, and the answers to each are added to the
    Parquet folder ``ledger`` before the next. A run that is started again
    with the same ledger sends only what the sink hasn't stored. Once an
    answer closes a run, later slices send nothing more for it, and what is
    left of it becomes ``skipped``. Of records with the same ``sink_id`` in a
    run, the last one listed is sent.
    """
    spark = planned.sparkSession
    kind = "harvest_key string, id string, outcome string, http_status int, error string, ts timestamp, closes_run boolean"
    names = [c.split()[0] for c in kind.split(", ")]
    spark.createDataFrame([], kind).write.mode("append").parquet(ledger)  # so that there is one to read
    documents = materialize_table(planned.where("outcome = 'succeeded'").groupBy("harvest_key", F.col("sink_id").alias("id")).agg(
        F.max_by("document", "place").alias("json")), "documents")
    for i in range(slices):
        told = spark.read.schema(kind).parquet(ledger)
        left = (documents.where(F.pmod(F.xxhash64("harvest_key", "id"), F.lit(slices)) == i)
                .join(told.where("outcome = 'succeeded'"), ["harvest_key", "id"], "left_anti")
                .join(told.where("closes_run"), "harvest_key", "left_anti"))
        sink(left.select("id", "harvest_key", "json")).select(names).write.mode("append").parquet(ledger)
    newest = F.struct((F.col("outcome") == "succeeded").alias("stored"), "ts")
    told = spark.read.schema(kind).parquet(ledger).groupBy("harvest_key", F.col("id").alias("sink_id")).agg(
        F.max_by(F.struct("outcome", F.coalesce("error", F.concat(F.lit("http "), F.col("http_status").cast("string"))).alias("reason")),
                 newest).alias("told"))
    sent = F.col("outcome") == "succeeded"
    answer = F.coalesce("told", F.struct(F.lit("skipped").alias("outcome"), F.lit("run closed").alias("reason")))
    return planned.join(told, ["harvest_key", "sink_id"], "left").select(
        "service_key", "harvest_key", "record", F.when(sent, answer["outcome"]).otherwise(F.col("outcome")).alias("outcome"), "sink_id",
        F.when(sent, F.when(answer["outcome"] != "succeeded", answer["reason"])).otherwise(F.col("reason")).alias("reason"))


def run_harvests(spark: SparkSession, root: str, sink: Sink | None = None, out_dir: str | None = None,
                 since: str | None = None, max_entities: int | None = None) -> DataFrame:
    """Carry out every run on its source, with its own start date and limit, and count what became of its records.

    Without a ``sink`` this is a dry run, which takes it that the sink accepts
    everything and writes nothing. With one, ``out_dir`` gets the ledger of
    ``deliveries`` (see :func:`deliver_planned`), an ``outcomes`` snapshot with
    a row per listed record, and the counts per run, appended to ``status``.
    """
    if (sink is None) != (out_dir is None):
        raise ValueError("a run into a sink needs a folder for its ledger, and a dry run writes none")
    settings = run_settings(spark, root, since, max_entities)
    records = listed_records(spark, root)
    outcomes = plan_runs(records if sink else records.drop("document"), settings)
    if sink is None:
        return count_run_outcomes(outcomes, settings)
    outcomes = spark.read.parquet(write_snapshot(deliver_planned(outcomes, sink, f"{out_dir}/deliveries"), out_dir, "outcomes"))
    status = materialize_table(count_run_outcomes(outcomes, settings), "status")
    append_ledger(status, f"{out_dir}/status")
    return status


def harvest_dry_run(spark: SparkSession, root: str, out_dir: str | None = None, since: str | None = None,
                    max_entities: int | None = None) -> DataFrame:
    """Outcome of every listed record of all five sources, without writing to a sink.

    With ``since`` or ``max_entities``, records that a run with them would
    leave out are left out here too. With ``out_dir``, the outcomes, the counts
    of each run (``status``) and the failed records (``errors``) are also
    written there, in new folders.
    """
    outcomes = listed_records(spark, root).drop("document")
    if since is not None or max_entities is not None:
        keys = outcomes.select("harvest_key").distinct()
        chosen = keys.select("harvest_key", F.lit(since).cast("timestamp").alias("since"),
                             F.lit(max_entities if (max_entities or 0) >= 1 else None).cast("long").alias("cap"))
        outcomes = plan_runs(outcomes, chosen).where("outcome not in ('older', 'beyond_cap')")
    outcomes = outcomes.select(OUTCOME)
    if out_dir is None:
        return outcomes
    outcomes.write.parquet(f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    outcomes.groupBy("service_key", "harvest_key").agg(*[
        F.count_if(F.col("outcome") == outcome).alias(name) for name, outcome in
        (("num_succeeded", "succeeded"), ("num_failed", "source_error"), ("num_skipped", "skipped"))
    ]).write.parquet(f"{out_dir}/status")
    outcomes.where("outcome = 'source_error'").write.parquet(f"{out_dir}/errors")
    return outcomes


def missing_attempts(expected: DataFrame, attempts: DataFrame) -> DataFrame:
    """Ids (``harvest_key, id``) that are ``expected`` more often than ``attempts`` tried them.

    An attempt counts for the expected id of its run that equals its
    ``sink_id``, else for the one that equals its ``source_uri``. Both sides
    are counted before they meet, so repeats make no pairs.
    """
    wanted = materialize_table(expected.groupBy("harvest_key", "id").agg(F.count("*").alias("expected")), "expected")
    tried = attempts.groupBy("harvest_key", "sink_id", "source_uri").agg(F.count("*").alias("n"))
    known = wanted.select("harvest_key", F.col("id").alias("sink_id"), F.lit(True).alias("known"))
    named = tried.join(known, ["harvest_key", "sink_id"], "left").select(
        "harvest_key", F.when(F.col("known"), F.col("sink_id")).otherwise(F.col("source_uri")).alias("id"), "n")
    counted = named.groupBy("harvest_key", "id").agg(F.sum("n").alias("attempted"))
    return wanted.join(counted, ["harvest_key", "id"], "left").select(
        "harvest_key", "id", "expected", F.coalesce("attempted", F.lit(0)).cast("long").alias("attempted")).withColumn(
        "missing", F.col("expected") - F.col("attempted")).where("missing > 0")


def unseen_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that finished runs should have tried but never did."""
    runs = read_table(spark, root, "harvest_runs")
    finished = acc.derive_lifecycle(runs, read_table(spark, root, "run_log")).where("lifecycle in ('SUCCEEDED', 'ABORTED')")
    planned = plan_runs(listed_records(spark, root).drop("document"), acc.latest_run_settings(runs))
    expected = planned.where("outcome in ('succeeded', 'source_error')").join(finished, "harvest_key", "left_semi").select(
        "harvest_key", F.coalesce("sink_id", "record").alias("id"))
    attempts = acc.dedupe_attempts(read_table(spark, root, "attempts")).where("outcome <> 'skipped'")
    return missing_attempts(expected, attempts)
