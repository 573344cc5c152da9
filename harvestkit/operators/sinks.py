"""Catalogue sinks: upsert, JSON documents, delivery and run status documents."""

from __future__ import annotations

import os
import time
import urllib.request
import uuid
from typing import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.operators.accounting import CLOSING_STATUSES, LIFECYCLE_CODES
from harvestkit.session import ship_package

# Catalogue variant names; every other variant is shown as Item.
SINK_VARIANTS = {"BOOK": "Book", "COLLECTION": "Collection", "DATA_SET": "DataSet",
                 "NEWSPAPER_PAGE": "NewspaperPage", "PAPER": "Paper"}

CATALOG_COLUMNS = ["sink_id", "service_key", "source_id", "source_uri", "parent_sink_id",
                   "container_sink_id", "container_name", "variant", "media_type", "full_text",
                   "elements", "images", "harvest_key", "updated_at"]


def upsert_entities(catalog: DataFrame, batch: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Merge ``batch`` into ``catalog`` by ``sink_id``; a batch row replaces the entity whole.

    ``batch`` has the catalogue columns except ``updated_at`` plus
    ``fetched_at``; its newest row per sink_id wins (then larger ``order``
    columns) and ``updated_at`` becomes that ``fetched_at``. Catalogue rows
    without a batch row are kept. Nothing is deleted, and upserting the same
    batch twice equals upserting it once. One shuffle keyed by ``sink_id``.
    """
    order = order or []
    b = batch.withColumn("updated_at", F.col("fetched_at"))
    cols = CATALOG_COLUMNS
    tb = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    left = catalog.select(*cols, F.lit(0).alias("_prio"), *[F.lit(None).cast(b.schema[c].dataType).alias(f"_o{i}")
                                                           for i, c in enumerate(order)])
    right = b.select(*cols, F.lit(1).alias("_prio"), *tb)
    w = Window.partitionBy("sink_id").orderBy(
        F.col("_prio").desc(), F.col("updated_at").desc(),
        *[F.col(f"_o{i}").desc() for i in range(len(order))])
    return (left.unionByName(right).withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").select(*cols))


def latest_per_sink_id(entities: DataFrame, order: list[str]) -> DataFrame:
    """One row per ``sink_id``: the first by ``order`` (all descending)."""
    w = Window.partitionBy("sink_id").orderBy(*[F.col(c).desc() for c in order])
    return entities.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def document_json() -> Column:
    """The sink's JSON document of an entity row; null fields are left out."""
    names = F.create_map(*[F.lit(x) for kv in SINK_VARIANTS.items() for x in kv])
    mapped = F.coalesce(F.try_element_at(names, F.col("variant")), F.lit("Item"))
    images = F.transform(F.coalesce("images", F.array()), lambda i: F.struct(
        F.lower(i["crop"]).alias("crop"),
        F.when(i["size"] > 0, i["size"].cast("variant")).otherwise(F.lit("full").cast("variant")).alias("size"),
        i["uri"].alias("uri"), i["master"].alias("master")))
    doc = F.struct(
        F.col("sink_id").alias("id"), "source_id", "source_uri", "service_key", "harvest_key",
        F.col("parent_sink_id").alias("parent_id"), F.col("container_sink_id").alias("container_id"),
        "container_name", mapped.alias("variant"), "media_type", "full_text",
        F.transform(F.coalesce("elements", F.array()), lambda e: F.struct(
            e["name"].alias("name"), e["value"].alias("value"))).alias("elements"),
        images.alias("images"))
    return F.to_json(doc)


def sink_documents(entities: DataFrame) -> DataFrame:
    """The sink's JSON document of each entity: ``id, json``."""
    return entities.select(F.col("sink_id").alias("id"), document_json().alias("json"))


def write_snapshot(df: DataFrame, base_dir: str, name: str = "catalog",
                   snapshot_id: str | None = None, partitions: int | None = None) -> str:
    """Write ``df`` as a new Parquet snapshot under ``base_dir`` and return its path.

    A fresh folder per snapshot means the snapshot being read is never
    overwritten; rows are clustered by ``sink_id`` so later merges and
    lookups read sorted files.
    """
    sid = snapshot_id or time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    path = os.path.join(base_dir, f"{name}-{sid}")
    out = df.repartition(partitions, "sink_id") if partitions else df
    out.sortWithinPartitions("sink_id").write.mode("errorifexists").parquet(path)
    return path


def append_ledger(df: DataFrame, path: str) -> None:
    """Append rows to a run ledger (Parquet, append-only)."""
    df.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(path)


def as_rejects(df: DataFrame, source: str, record: str | None = None) -> DataFrame:
    """Rows that a job sets aside, in one form for all jobs: ``harvest_key, source, uri, record, reason``.

    ``record`` names the column that identifies the record. The reason is
    ``reason``, or else the ``broken`` rules.
    """
    text = lambda c: (F.col(c) if c in df.columns else F.lit(None)).cast("string")
    reason = F.array_join("broken", "; ") if "broken" in df.columns else F.col("reason")
    return df.select("harvest_key", F.lit(source).alias("source"), text("uri").alias("uri"),
                     text(record or "").alias("record"), reason.alias("reason"))


def quarantine(rejects: DataFrame, out_dir: str | None) -> None:
    """Append :func:`as_rejects` rows to the ``rejects`` table under ``out_dir``, if there is one."""
    if out_dir is not None:
        rejects.write.mode("append").parquet(os.path.join(out_dir, "rejects"))


def status_documents(status: DataFrame) -> DataFrame:
    """Status document of each run from its harvest status row.

    ``status`` has ``harvest_key, lifecycle, num_reported, num_succeeded,
    num_failed, messages``.
    """
    code = F.element_at(F.create_map(*[F.lit(x) for kv in LIFECYCLE_CODES.items() for x in kv]),
                        F.col("lifecycle")).cast("int")
    return status.select(
        "harvest_key", code.alias("status"), F.col("num_reported").alias("num_items"),
        "num_succeeded", "num_failed",
        F.to_json(F.struct(code.alias("status"), F.col("num_reported").alias("num_items"),
                           "num_succeeded", "num_failed", "messages")).alias("json"))


DELIVERY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("harvest_key", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response_body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

Sender = Callable[[str, str, float], tuple[int, str]]


def http_put(uri: str, body: str, timeout: float) -> tuple[int, str]:
    req = urllib.request.Request(uri, data=body.encode("utf-8"), method="PUT",
                                 headers={"Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def deliver_entities(documents: DataFrame, endpoint: str, parallelism: int,
                     sender: Sender | None = None, timeout_s: float = 30.0) -> DataFrame:
    """PUT each document (``id, harvest_key, json``) to ``{endpoint}/api/v1/items/{id}``.

    Returns one outcome row per document: 204 succeeds; 480 and 481 mean the
    sink closed the run, after which that task sends nothing more for the
    run and its remaining documents are ``skipped``; any other status fails
    the row. Delivery is at least once: land the outcomes before reusing them.
    """
    ship_package(documents.sparkSession)
    send = sender or http_put
    base = endpoint.rstrip("/")

    def run(batches):
        closed: set[str] = set()
        for batch in batches:
            ids = batch.column("id").to_pylist()
            keys = batch.column("harvest_key").to_pylist()
            docs = batch.column("json").to_pylist()
            out = {f.name: [] for f in DELIVERY.fields}
            for i, key, doc in zip(ids, keys, docs):
                status, body, err = None, None, None
                if key in closed:
                    err = "run closed"
                else:
                    try:
                        status, body = send(f"{base}/api/v1/items/{i}", doc, timeout_s)
                    except Exception as e:
                        err = f"{type(e).__name__}: {e}"
                    if status in CLOSING_STATUSES:
                        closed.add(key)
                out["id"].append(i)
                out["harvest_key"].append(key)
                out["http_status"].append(status)
                out["response_body"].append(body)
                out["error"].append(err)
                out["ts"].append(int(time.time() * 1_000_000))
            yield pa.RecordBatch.from_arrays([
                pa.array(out["id"], pa.string()), pa.array(out["harvest_key"], pa.string()),
                pa.array(out["http_status"], pa.int32()), pa.array(out["response_body"], pa.string()),
                pa.array(out["error"], pa.string()), pa.array(out["ts"], pa.timestamp("us", tz="UTC"))],
                names=[f.name for f in DELIVERY.fields])

    sent = documents.repartition(max(1, parallelism)).mapInArrow(run, DELIVERY)
    outcome = (F.when(F.col("http_status") == 204, "succeeded")
               .when(F.col("error") == "run closed", "skipped")
               .otherwise("sink_error"))
    return sent.withColumn("outcome", outcome).withColumn(
        "closes_run", F.coalesce(F.col("http_status").isin(*CLOSING_STATUSES), F.lit(False)))


__all__ = ["upsert_entities", "latest_per_sink_id", "sink_documents", "write_snapshot",
           "append_ledger", "as_rejects", "quarantine", "status_documents", "deliver_entities"]
