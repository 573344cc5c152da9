"""Deduplicated WARC archives of web pages.

Only the payload digests are shuffled to find equal payloads. One page of each
set keeps its payload in a ``response`` record; the others become ``revisit``
records that refer to it. Reading joins the revisits to their originals again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.session import checkpoint_dir, ship_package

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("page_id long, uri string, record_id string, record_type string, refers_to_id string, "
           "payload_digest string, payload_bytes long, payload string")


def base32(digests: pa.Array) -> pa.Array:
    """Base-32 text of hex digests, as WARC headers write them."""
    return pa.array([base64.b32encode(bytes.fromhex(d)).decode() for d in digests.to_pylist()], pa.string())


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """For each page whose payload another page holds too: ``page_id`` and the page it ``refers_to``.

    ``pages`` has page_id and html. The largest page_id of equal payloads is the
    original; payloads under ``min_bytes`` are never shared.
    """
    headers = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"),
                           F.octet_length(F.coalesce("html", F.lit(""))).alias("bytes")).where(F.col("bytes") >= min_bytes)
    originals = (headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
                 .where("copies > 1").select("digest", "refers_to"))
    return (headers.join(originals, "digest").where("page_id < refers_to")
            .select("page_id", "refers_to").distinct())


def _record_id(page_id: Column) -> Column:
    """A record's URN, the same each time for a page."""
    h = F.md5(F.concat(F.lit("page "), page_id.cast("string")))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, pages_per_file: int = 5_000) -> None:
    """Write one WARC record per page as gzipped archives in the folder ``path``.

    ``pages`` has page_id, url and html; other columns are ignored. A null html
    is an empty payload, a null url an empty URI; white space in a URI is
    escaped, as it would break the header. The date is that of the writing.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", "html").join(resolve_revisits(pages, min_bytes), "page_id", "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length(html).cast("string"), F.lit(CRLF * 2))
    body = F.concat(http, F.when(revisit, F.lit("")).otherwise(html))
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX")
    fields = {
        "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": now,
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.arrow_udf(base32, "string")(F.sha1(html))),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("refers_to"))),
        "WARC-Profile": F.when(revisit, F.lit(PROFILE)),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in fields.items()]
    record = F.concat(F.lit(f"WARC/1.1{CRLF}"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(CRLF), body)
    (marked.select(record.alias("record")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", pages_per_file).text(path))


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive, as rows of ``RECORDS``; lengths are taken from the headers."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip(CRLF).partition(": ")
            head[name] = value
        http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        whole = head["WARC-Type"] == "response"
        if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} doesn't match its digest")
        size = int(http.rpartition(b"Content-Length: ")[2])
        page = int(head["Page-ID"]) if "Page-ID" in head else None
        yield (page, head["WARC-Target-URI"], head["WARC-Record-ID"], head["WARC-Type"], head.get("WARC-Refers-To"),
               digest, size, payload.decode() if whole else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives under ``path`` (columns of ``RECORDS``).

    Revisits have no payload of their own; join ``refers_to_id`` to ``record_id``
    for it. ``payloads=False`` leaves the payload column null.
    """
    ship_package(spark)
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in RECORDS.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = parse_archive(gzip.open(io.BytesIO(content.as_buffer())))
                if not payloads:
                    rows = (r[:-1] + (None,) for r in rows)
                columns = list(zip(*rows)) or [()] * len(schema)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell each page's record type and original."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    records = read_archives(spark, path, payloads=False)
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to")).distinct()
    return records.join(originals, "refers_to_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
