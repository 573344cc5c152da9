"""Incremental library harvests and live run status as Structured Streaming jobs.

Both jobs keep their cursor in a streaming checkpoint, so a stopped job
resumes where it left off, and both write their results in folders named by
micro-batch id, so a replayed batch rewrites the same folder with the same
rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from harvestkit.operators.accounting import FAILED_OUTCOMES
from harvestkit.operators.library import normalize_library, parse_library_docs
from harvestkit.operators.sinks import latest_per_sink_id, upsert_entities
from harvestkit.schemas import TABLES
from harvestkit.session import checkpoint_dir, ship_package

_ENTITY_COLS = ["sink_id", "service_key", "source_id", "source_uri", "parent_sink_id",
                "container_sink_id", "container_name", "variant", "media_type", "full_text",
                "elements", "images", "harvest_key"]


def _read_stream(spark: SparkSession, schema, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder, or a single landed file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system it names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(at) and files.getFileStatus(at).isFile()


def _default_dir(spark: SparkSession, job: str, root: str) -> str:
    """A folder for this application's run of ``job`` over ``root``; name one yourself to resume later."""
    return os.path.join(checkpoint_dir(spark), job, hashlib.sha256(os.path.normpath(root).encode()).hexdigest()[:16])


def _batch_dir(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch={batch_id:012d}")


def _written(spark: SparkSession, folder: str) -> DataFrame | None:
    """What batches have written to ``folder`` so far, with their ``batch``; None before the first one."""
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at):
        return None
    return spark.read.parquet(folder)


def library_delta(batch: DataFrame, key: str = "library") -> tuple[DataFrame, DataFrame]:
    """Valid library entities of one batch of responses (newest per sink_id) and its rejects."""
    return _split(normalize_library(parse_library_docs(batch), key))


def _split(ents: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = ents.where("valid").select(*_ENTITY_COLS, "fetched_at", "response_id")
    rejects = ents.where(~F.col("valid")).select(
        "response_id", "harvest_key", "uri", F.array_join("broken", "; ").alias("reason"))
    return good, rejects


def start_stream_harvest(spark: SparkSession, docs_path: str, out_dir: str,
                         key: str = "library", files_per_batch: int | None = None,
                         available_now: bool = True, snapshot_every: int = 10):
    """Start the incremental library harvest over landed response files at ``docs_path``.

    Each micro-batch is routed, normalised and validated; its valid entities
    go to ``out_dir/deltas/batch=N`` and its rejects to
    ``out_dir/rejects/batch=N``. Every ``snapshot_every`` batches, if those
    since the last snapshot hold as many entities as it does, the newest
    version of each entity harvested so far goes to
    ``out_dir/snapshots/batch=N``. So a reader merges only the batches after
    it, and all snapshots together hold at most twice the batches, however many
    there are. The stream's checkpoint is ``out_dir/checkpoint``. Returns the
    running ``StreamingQuery``.
    """
    deltas = os.path.join(out_dir, "deltas")
    rejects = os.path.join(out_dir, "rejects")
    stream = _read_stream(spark, TABLES["library_docs"], docs_path, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # both outputs come from one normalisation of the batch
        ents = normalize_library(parse_library_docs(batch), key).persist()
        try:
            good, bad = _split(ents)
            good.write.mode("overwrite").parquet(_batch_dir(deltas, batch_id))
            bad.write.mode("overwrite").parquet(_batch_dir(rejects, batch_id))
        finally:
            ents.unpersist()
        if (batch_id + 1) % snapshot_every == 0:
            later, *snapshot = _harvested(batch.sparkSession, out_dir, batch_id)
            if not snapshot or later.count() >= snapshot[0].count():
                newest = latest_per_sink_id(reduce(DataFrame.unionByName, snapshot, later), ["fetched_at", "response_id"])
                newest.write.mode("overwrite").parquet(_batch_dir(os.path.join(out_dir, "snapshots"), batch_id))

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _harvested(spark: SparkSession, out_dir: str, upto: int | None = None) -> list[DataFrame]:
    """Entities of all batches after the newest snapshot, then those of the snapshot; what doesn't exist is left out.

    With ``upto``, the state after that batch, built from snapshots before
    it: a replayed batch doesn't read the snapshot that it writes again.
    """
    deltas = _written(spark, os.path.join(out_dir, "deltas"))
    if deltas is None:
        return []
    if upto is not None:
        deltas = deltas.where(F.col("batch") <= upto)
    snapshots = _written(spark, os.path.join(out_dir, "snapshots"))
    ids = {int(n) for f in (snapshots.inputFiles() if snapshots is not None else []) for n in re.findall(r"/batch=(\d+)/", f)}
    ids = {n for n in ids if upto is None or n < upto}
    if not ids:
        return [deltas.drop("batch")]
    last = max(ids)
    return [deltas.where(F.col("batch") > last).drop("batch"), snapshots.where(F.col("batch") == last).drop("batch")]


def current_catalog(spark: SparkSession, catalog: DataFrame, out_dir: str) -> DataFrame:
    """The catalogue with everything harvested so far upserted into it.

    The newest fetch per sink_id wins whatever batch it arrived in, so the
    result does not depend on batch boundaries, arrival order or replays.
    """
    parts = _harvested(spark, out_dir)
    return upsert_entities(catalog, reduce(DataFrame.unionByName, parts), order=["response_id"]) if parts else catalog


def stream_harvest(spark: SparkSession, root: str, out_dir: str | None = None,
                   files_per_batch: int | None = 1) -> DataFrame:
    """Run the incremental library harvest to the end of the landed responses.

    Returns the resulting catalogue (one row per sink_id).
    """
    from harvestkit.sources.landed import read_table, table_path
    out = out_dir or _default_dir(spark, "stream-harvest", root)
    q = start_stream_harvest(spark, table_path(root, "library_docs"), out,
                             files_per_batch=files_per_batch)
    q.awaitTermination()
    return current_catalog(spark, read_table(spark, root, "catalog"), out).select(
        "sink_id", "harvest_key", "variant", "elements", "images", "updated_at")


#: What decides between copies of an attempt, in this order, as in ``accounting.dedupe_attempts``. Copies equal in all
#: of it count alike, so neither messages nor bodies are kept in state.
_COPY = ("logged_at", "harvest_key", "seq", "ts", "sink_id", "source_uri", "outcome")
_COUNTS = ("harvest_key", "attempts", "succeeded", "failed")
#: Neighbouring attempt ids that share a state entry: Python is called once for all of them, and the entry stays small.
_NEIGHBOURS_BITS = 8
_EVENTS = ("fatal", "closed", "ended", "started")


def _count_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the first copy of each attempt; count it for its run and take back what an earlier choice had counted."""
    order = lambda copy: [(v is not None, v) for v in copy]
    before = json.loads(state.get[0]) if state.exists else {}
    kept = dict(before)
    for frame in frames:
        columns = [[None if v is None or v != v else v if isinstance(v, str) else int(v) for v in frame[c].tolist()]
                   for c in ("attempt_id", *_COPY)]
        for attempt, *copy in zip(*columns):
            attempt = str(attempt)
            if attempt not in kept or order(copy) < order(kept[attempt]):
                kept[attempt] = copy
    changed = [a for a in kept if kept[a] != before.get(a)]
    if changed:
        state.update((json.dumps(kept),))
        counts = [(copy[1], sign, sign * (copy[-1] == "succeeded"), sign * (copy[-1] in FAILED_OUTCOMES))
                  for a in changed for copy, sign in ((before.get(a), -1), (kept[a], 1)) if copy]
        yield pd.DataFrame(counts, columns=_COUNTS).groupby("harvest_key", as_index=False).sum()


def start_status_stream(spark: SparkSession, attempts_path: str, run_log_path: str, out_dir: str,
                        available_now: bool = True):
    """Start the live run status over landed attempt and run-event files.

    Streaming state holds, per ``attempt_id``, the copy with the earliest
    ``logged_at``. When an earlier copy arrives late, the count of the one
    before it is taken back. Each micro-batch writes only what its new rows
    change, one row per run, to ``out_dir/changes/batch=N``; the sum of all
    changes is the status (:func:`latest_status`). No watermark drops late
    rows, and the sum doesn't depend on arrival order.
    """
    ship_package(spark)
    micros = lambda c: F.unix_micros(c).alias(c)
    att = _read_stream(spark, TABLES["attempts"], attempts_path).select(
        F.shiftright("attempt_id", _NEIGHBOURS_BITS).alias("neighbours"), "attempt_id",
        *[micros(c) if c in ("logged_at", "ts") else c for c in _COPY])
    counted = att.groupBy("neighbours").applyInPandasWithState(
        _count_changes, "harvest_key string, attempts long, succeeded long, failed long", "kept string",
        "update", GroupStateTimeout.NoTimeout)
    events = _read_stream(spark, TABLES["run_log"], run_log_path).select("harvest_key", "event")
    target = os.path.join(out_dir, "changes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.where(F.col("harvest_key").isNotNull()).groupBy("harvest_key").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("attempts", "succeeded", "failed")],
            F.count("event").alias("events"), *[F.coalesce(F.bool_or(F.col("event") == e), F.lit(False)).alias(e) for e in _EVENTS])
        changes.write.mode("overwrite").parquet(_batch_dir(target, batch_id))

    writer = (counted.unionByName(events, allowMissingColumns=True).writeStream.outputMode("update")
              .foreachBatch(write_batch).option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counters and lifecycle of every run seen so far: the sum of all written changes."""
    life = (F.when(F.col("fatal"), "FAILED").when(F.col("closed"), "ABORTED")
            .when(F.col("ended"), "SUCCEEDED").when(F.col("started"), "RUNNING").otherwise("NEW"))
    return (spark.read.parquet(os.path.join(out_dir, "changes")).groupBy("harvest_key")
            .agg(F.sum("succeeded").alias("num_succeeded"), F.sum("failed").alias("num_failed"),
                 F.sum(F.col("attempts") + F.col("events")).alias("seen"), *[F.bool_or(e).alias(e) for e in _EVENTS])
            .where("seen > 0").select("harvest_key", "num_succeeded", "num_failed", life.alias("lifecycle")))


def stream_harvest_status(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the live status stream to the end of the landed tables and return the final status."""
    from harvestkit.sources.landed import table_path
    out = out_dir or _default_dir(spark, "stream-status", root)
    q = start_status_stream(spark, table_path(root, "attempts"), table_path(root, "run_log"), out)
    q.awaitTermination()
    return latest_status(spark, out).select("harvest_key", "num_succeeded", "num_failed", "lifecycle")


# ---- DuckDB statement stating the catalogue the stream ends with ----

def _stream_harvest_sql() -> str:
    from harvestkit.operators.library import (
        NORMALIZE_AGENTS_SQL, NORMALIZE_COLLECTIONS_SQL, NORMALIZE_ITEMS_SQL)
    cols = "response_id, harvest_key, sink_id, variant, elements, images"
    return f"""
WITH e AS (SELECT {cols} FROM ({NORMALIZE_ITEMS_SQL}) a
           UNION ALL SELECT {cols} FROM ({NORMALIZE_COLLECTIONS_SQL}) b
           UNION ALL SELECT {cols} FROM ({NORMALIZE_AGENTS_SQL}) c),
b AS (SELECT e.*, d.fetched_at FROM e JOIN library_docs d USING (response_id)
      QUALIFY row_number() OVER (PARTITION BY sink_id ORDER BY d.fetched_at DESC, response_id DESC) = 1)
SELECT sink_id, harvest_key, variant, elements, images, fetched_at AS updated_at FROM b
UNION ALL
SELECT sink_id, harvest_key, variant, elements, images, updated_at FROM catalog
WHERE sink_id NOT IN (SELECT sink_id FROM b)"""


STREAM_HARVEST_SQL = _stream_harvest_sql()


def _stream_status_sql() -> str:
    from harvestkit.operators.accounting import _DEDUPED
    return f"""
WITH d AS {_DEDUPED},
keys AS (SELECT harvest_key FROM d UNION SELECT harvest_key FROM run_log),
c AS (SELECT harvest_key, count(*) FILTER (WHERE outcome = 'succeeded') AS s,
             count(*) FILTER (WHERE outcome IN ('source_error', 'sink_error')) AS f
      FROM d GROUP BY harvest_key),
l AS (SELECT harvest_key, bool_or(event = 'fatal') AS fa, bool_or(event = 'closed') AS cl,
             bool_or(event = 'ended') AS en, bool_or(event = 'started') AS st
      FROM run_log GROUP BY harvest_key)
SELECT k.harvest_key, coalesce(c.s, 0) AS num_succeeded, coalesce(c.f, 0) AS num_failed,
  CASE WHEN l.fa THEN 'FAILED' WHEN l.cl THEN 'ABORTED' WHEN l.en THEN 'SUCCEEDED'
       WHEN l.st THEN 'RUNNING' ELSE 'NEW' END AS lifecycle
FROM keys k LEFT JOIN c USING (harvest_key) LEFT JOIN l USING (harvest_key)"""


STREAM_HARVEST_STATUS_SQL = _stream_status_sql()
