"""Streaming harvest and live status equal their batch counterparts."""

import datetime as dt
import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from harvestkit.operators import accounting as acc
from harvestkit.operators.library import normalize_library, parse_library_docs
from harvestkit.operators.sinks import CATALOG_COLUMNS, upsert_entities
from harvestkit.schemas import TABLES
from harvestkit.sources.landed import read_table
from harvestkit.streaming import harvest_stream as hs


def _rows(df):
    return sorted((r.sink_id, r.harvest_key, r.variant, tuple(r.elements), tuple(r.images), r.updated_at)
                  for r in df.collect())


def test_stream_harvest_matches_batch_upsert_across_restarts(spark, small):
    docs = read_table(spark, small, "library_docs")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    # three files in an order unrelated to fetch time; the stream sees two, stops, then the third
    parts = [docs.where(F.pmod(F.col("response_id"), F.lit(3)) == i) for i in (2, 0, 1)]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    for i in range(2):
        src = os.path.join(landing, f"part{i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src, f), os.path.join(landing, f"f{i}.parquet"))
    q = hs.start_stream_harvest(spark, landing, out, files_per_batch=1, snapshot_every=2)
    q.awaitTermination()
    assert os.listdir(os.path.join(out, "snapshots")) == ["batch=000000000001"]
    parts[2].coalesce(1).write.parquet(os.path.join(landing, "part2"))
    for f in os.listdir(os.path.join(landing, "part2")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(landing, "part2", f), os.path.join(landing, "f2.parquet"))
    q = hs.start_stream_harvest(spark, landing, out, files_per_batch=1, snapshot_every=2)
    q.awaitTermination()
    catalog = read_table(spark, small, "catalog")
    streamed = hs.current_catalog(spark, catalog, out)

    ents = normalize_library(parse_library_docs(docs)).where("valid")
    batch = upsert_entities(catalog, ents.select(*[c for c in CATALOG_COLUMNS if c != "updated_at"],
                                                 "fetched_at", "response_id"), order=["response_id"])
    assert _rows(streamed) == _rows(batch)


def test_snapshots_are_written_only_when_as_much_has_arrived_since_the_last_one(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for i in range(9):
        row = (i, "r1", f"https://library.example/agents/{i}", 200, "application/json",
               json.dumps({"class": "Agent", "id": i, "name": f"Agent {i}"}), dt.datetime(2024, 1, 1))
        cols = "response_id long, harvest_key string, uri string, status int, content_type string, body string, fetched_at timestamp"
        spark.createDataFrame([row], cols).coalesce(1).write.mode("append").parquet(landing)
    hs.start_stream_harvest(spark, landing, out, files_per_batch=1, snapshot_every=1).awaitTermination()
    assert sorted(os.listdir(os.path.join(out, "snapshots"))) == [f"batch={n:012d}" for n in (0, 1, 3, 7)]
    catalog = spark.createDataFrame([], TABLES["catalog"])
    assert sorted(r.source_id for r in hs.current_catalog(spark, catalog, out).collect()) == [str(i) for i in range(9)]


def test_status_stream_matches_batch(spark, small):
    out = tempfile.mkdtemp(prefix="status-")
    st = hs.stream_harvest_status(spark, small, out)
    att = read_table(spark, small, "attempts")
    ev = read_table(spark, small, "run_log")
    want = (acc.count_outcomes(att).join(acc.derive_lifecycle(att.select("harvest_key"), ev), "harvest_key", "right")
            .select("harvest_key", F.coalesce("num_succeeded", F.lit(0)).alias("s"),
                    F.coalesce("num_failed", F.lit(0)).alias("f"), "lifecycle"))
    assert sorted(map(tuple, st.collect())) == sorted(map(tuple, want.collect()))
    again = hs.stream_harvest_status(spark, small, out)   # restart from the checkpoint: same result
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, st.collect()))


def test_status_stream_keeps_earliest_logged_copy_whatever_arrives_first(spark):
    t0 = dt.datetime(2024, 1, 1)
    cols = TABLES["attempts"].fieldNames()

    def attempt(aid, run, outcome, logged):
        row = dict.fromkeys(cols)
        row.update(attempt_id=aid, harvest_key=run, seq=aid, ts=t0, logged_at=logged, outcome=outcome)
        return tuple(row[c] for c in cols)

    def land(df, folder, name):
        scratch = tempfile.mkdtemp(prefix="part-")
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, "p"))
        part = [f for f in os.listdir(os.path.join(scratch, "p")) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(scratch, "p", part), os.path.join(folder, name))

    landing = tempfile.mkdtemp(prefix="attempts-")
    events = tempfile.mkdtemp(prefix="events-")
    ev = [(1, "r1", t0, "started", None), (2, "r1", t0, "ended", None)]
    land(spark.createDataFrame(ev, TABLES["run_log"]), events, "e.parquet")
    # the copy logged later lands first and names another run and outcome
    first = [attempt(1, "r2", "sink_error", t0 + dt.timedelta(days=2)), attempt(2, "r1", "succeeded", t0)]
    second = [attempt(1, "r1", "succeeded", t0), attempt(2, "r1", "succeeded", t0)]
    out = tempfile.mkdtemp(prefix="status-")
    for name, rows in (("a.parquet", first), ("b.parquet", second)):
        land(spark.createDataFrame(rows, TABLES["attempts"]), landing, name)
        q = hs.start_status_stream(spark, landing, events, out)
        q.awaitTermination()
    got = sorted(map(tuple, hs.latest_status(spark, out).collect()))
    assert got == [("r1", 2, 0, "SUCCEEDED")]
    # the second batch writes what changes: attempt 1 moves from r2 to r1, the repeat of attempt 2 changes nothing
    second = spark.read.parquet(os.path.join(out, "changes")).where("batch = 1")
    assert sorted(tuple(r)[:4] for r in second.collect()) == [("r1", 1, 1, 0), ("r2", -1, 0, -1)]
