"""Newspaper link manifests: ``<xml><info/><link>URL</link>...<info/></xml>``.

A manifest that does not end with ``</xml>`` was cut short, and one that is not
well-formed can't be read; its run fails as a whole and contributes no links,
because a partial listing cannot be counted.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.functions.xml import manifest_links
from harvestkit.session import materialize_table, ship_package

# Pieces of a plain manifest, cut after each link: nothing but white space and infos stands between its links.
_GAP = r"[ \t\r\n]*+"
_CHARS = r"[^<>&\x00-\x08\x0B-\x1F\uFFFE\uFFFF]*+"
_TEXT = rf"{_CHARS}(?:&(?:amp|lt|gt|quot|apos);{_CHARS})*+"
_HEAD = rf"""\A(?:<\?xml version="1\.0"(?: encoding="(?:UTF|utf)-8")?\?>{_GAP})?<xml>"""
_INFOS = rf"{_GAP}(?:(?:<info>{_TEXT}</info>|<info/>){_GAP})*+"
_LINK = rf"(?:{_HEAD}|\A){_INFOS}<link>{_TEXT}\z"
_TAIL = rf"(?:{_HEAD}|\A){_INFOS}</xml>{_GAP}\z"


def with_links(manifests: DataFrame) -> DataFrame:
    """Add ``links``, the texts of a manifest's links; null if it failed, was cut short or is malformed."""
    ship_package(manifests.sparkSession)

    kind = pa.list_(pa.string())

    @F.arrow_udf("array<string>")
    def read(bodies: pa.Array) -> pa.Array:
        # one manifest at a time, so that only its links are Python objects
        texts = (b.as_py() for b in bodies)
        return pa.concat_arrays([pa.array([], kind), *(pa.array([manifest_links(t) if t else None], kind) for t in texts)])
    usable = (F.col("status") == 200) & is_finished(F.col("body"))
    return manifests.withColumn("links", read(F.when(usable, F.col("body"))))


def is_finished(body: Column) -> Column:
    return F.coalesce(body.rlike(r"</xml>\s*\z"), F.lit(False))


def scan_link_manifest(manifests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of finished manifests and the runs with an unusable one.

    Returns ``(links, fatal)``: ``links`` has one row per ``<link>`` of every
    finished manifest (``harvest_key, manifest_id, link, seq, place, fetched_at``,
    ``seq`` a 64-bit hash of the link, ``place`` its place in the manifest); ``fatal`` has one ``harvest_key,
    reason`` row per run with an unfinished, malformed or failed manifest. A
    harvest drops the links of fatal runs (:func:`links_of_sound_runs`).
    """
    m = with_links(manifests.select("manifest_id", "harvest_key", "status", "body", "fetched_at"))
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("http "), F.col("status").cast("string")))
              .when(is_finished(F.col("body")), F.lit("malformed manifest")).otherwise(F.lit("unfinished manifest")))
    fatal = m.where(F.col("links").isNull()).select("harvest_key", reason.alias("reason")).dropDuplicates(["harvest_key"])
    links = (m.select("harvest_key", "manifest_id", "fetched_at", F.posexplode("links").alias("place", "link"))
             .select("harvest_key", "manifest_id", "link", F.xxhash64("link").alias("seq"), "place", "fetched_at"))
    return links, fatal


def links_of_sound_runs(links: DataFrame, fatal: DataFrame) -> DataFrame:
    """Links of runs none of whose manifests was unfinished."""
    return links.join(fatal.select("harvest_key"), "harvest_key", "left_anti")


def scan_manifest_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Links of the manifests landed as files under ``path``; one large manifest is read by many tasks.

    Returns ``(links, fatal)``: ``links`` has ``file, link, seq, place`` (``seq`` a
    64-bit hash of the link, ``place`` ascending within a file, with gaps), and
    ``fatal`` has ``file, reason`` for each unfinished or malformed manifest,
    which gives no links. Spark's readers skip files of zero bytes, so these
    are in neither. Files are cut after each link, wherever Spark splits them.
    Only manifests that hold more than plain links and infos (comments,
    attributes, CDATA) are put together again and parsed whole.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # number of the row within its task
    place = F.col("_metadata.file_block_start").cast("decimal(19,0)") * F.lit(1 << 33).cast("decimal(10,0)") + row
    pieces = spark.read.option("lineSep", "</link>").text(path).select(
        F.col("_metadata.file_path").alias("file"), place.alias("place"), F.col("value").alias("piece"))
    head, tail, ends = (F.col("piece").rlike(p) for p in (_HEAD, _TAIL, r"</xml>\s*\z"))
    plain = ((F.min("place") == F.min(F.when(head, F.col("place")))) & (F.count_if(head) == 1) & (F.count_if(ends) == 1)
             & F.bool_and(tail | F.col("piece").rlike(_LINK)))
    finished = F.max("place") == F.max(F.when(ends, F.col("place")))
    # written, so that Spark knows its size, and can split a large file's pieces if it has to shuffle them
    files = materialize_table(pieces.groupBy("file").agg(
        F.coalesce(finished, F.lit(False)).alias("finished"), F.coalesce(plain, F.lit(False)).alias("plain")), "manifests")

    text = F.substring_index("piece", "<link>", -1)
    for name, char in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "'"), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(char))
    split = (pieces.where(~ends).join(files.where("finished and plain").select("file"), "file", "left_semi")
             .select("file", text.alias("link"), "place"))

    in_order = F.array_sort(F.collect_list(F.struct("place", "piece")))
    others = with_links(pieces.join(files.where("finished and not plain").select("file"), "file", "left_semi").groupBy("file")
                        .agg(F.array_join(in_order["piece"], "</link>").alias("body")).withColumn("status", F.lit(200)))
    whole = others.select("file", F.posexplode("links").alias("place", "link")).select("file", "link", "place")
    fatal = (files.where("not finished").select("file", F.lit("unfinished manifest").alias("reason"))
             .union(others.where("links is null").select("file", F.lit("malformed manifest"))))
    return split.union(whole).select("file", "link", F.xxhash64("link").alias("seq"), "place"), fatal
