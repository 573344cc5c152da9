"""Scans of landed JSON listing pages.

Each scan works page by page: it filters unusable responses, keeps the newest
copy of a page that was fetched twice and only then explodes the listed
records, so the wide part of the job is a narrow ``posexplode`` and the only
shuffles are over page rows, never over records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestkit.functions.columns import computed_once
from harvestkit.functions.text import decode_surrogate_escapes, query_param
from harvestkit.session import materialize_table

_PAGE_SCHEMA = ("struct<numResults:string, windowSize:string, start:string, "
                "results:array<string>, _corrupt_record:string>")
_LISTING_SCHEMA = ("struct<numResults:string, windowSize:string, start:string, "
                   "results:array<struct<uri:string>>, _corrupt_record:string>")

SHIFT = 1 << 32


def _reason(status, parsed_ok, has_results) -> F.Column:
    return (F.when(status != 200, F.concat(F.lit("http "), status.cast("string")))
            .when(~parsed_ok, F.lit("bad json"))
            .when(~has_results, F.lit("no results array")))


def newest_per(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (descending columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def parse_book_pages(pages: DataFrame) -> DataFrame:
    """One row per book page with its page number, parse result and reject reason."""
    j = F.from_json("body", _PAGE_SCHEMA)
    return (pages
            .withColumn("page_no", query_param(F.col("uri"), "page").try_cast("int"))
            .withColumn("j", j)
            .withColumn("reason", F.coalesce(_reason(
                F.col("status"),
                F.col("j").isNotNull() & F.col("j._corrupt_record").isNull(),
                F.col("j.results").isNotNull()), F.when(F.col("page_no").isNull(), "no page number"))))


def scan_book_pages(pages: DataFrame, caps: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Explode book catalogue pages into one row per listed record.

    Returns ``(records, rejects)``. Rejects are the unusable pages, one row and
    one failure each, with ``harvest_key, page_id, uri, reason``. Of a page
    number fetched twice the newest usable copy wins; an empty page ends its
    run, so later page numbers of that run are ignored.

    With ``caps`` (``harvest_key, cap``; null cap = no limit) only each run's
    first ``cap`` records by ``seq`` are kept. The cap is found on page
    metadata alone (records per page, written once as a small table): one
    edge row per capped run names the page and position of its last kept
    record, and the pages are then filtered against that per-run row, so
    records are never ranked, written or shuffled for the cap.
    """
    parsed = parse_book_pages(pages.select("page_id", "harvest_key", "uri", "status",
                                           "body", "fetched_at"))
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "harvest_key", "page_id", "uri", "reason")
    good = newest_per(parsed.where(F.col("reason").isNull()),
                      ["harvest_key", "page_no"],
                      [F.col("fetched_at").desc(), F.col("page_id").desc()])
    meta = good.select("harvest_key", "page_no", F.size("j.results").alias("records"))
    if caps is not None:
        from harvestkit.operators.ranking import rank_in_groups
        meta = materialize_table(meta, "book-pages")
    ends = (meta.where(F.col("records") == 0)
            .groupBy("harvest_key").agg(F.min("page_no").alias("end_page")))
    per_run = ends
    if caps is not None:
        live = (meta.join(ends, "harvest_key", "left")
                .where(F.col("end_page").isNull() | (F.col("page_no") < F.col("end_page"))))
        ranked = rank_in_groups(live.select("harvest_key", "page_no", "records"), "harvest_key", ["page_no"],
                                sums={"upto": F.col("records")})
        before = F.col("upto") - F.col("records")
        edge = (ranked.join(caps.where(F.col("cap").isNotNull()).select("harvest_key", "cap"), "harvest_key")
                .where((before < F.col("cap")) & (F.col("cap") <= F.col("upto")))
                .select("harvest_key", F.col("page_no").alias("edge_page"),
                        (F.col("cap") - before - 1).alias("edge_pos")))
        per_run = ends.join(edge, "harvest_key", "full")
    live = (good.join(per_run, "harvest_key", "left")
            .where(F.col("end_page").isNull() | (F.col("page_no") < F.col("end_page"))))
    rows = live.select("harvest_key", "page_id", "page_no", "fetched_at", "end_page",
                       *(["edge_page", "edge_pos"] if caps is not None else []),
                       F.posexplode("j.results").alias("position", "record"))
    if caps is not None:
        rows = rows.where(F.col("edge_page").isNull() | (F.col("page_no") < F.col("edge_page"))
                          | ((F.col("page_no") == F.col("edge_page")) & (F.col("position") <= F.col("edge_pos"))))
    rows = (computed_once(rows, "_v", F.try_parse_json("record"))
            .withColumn("seq", F.col("page_no").cast("long") * F.lit(SHIFT) + F.col("position"))
            .withColumn("record_id", F.when(
                F.schema_of_variant(F.try_variant_get("_v", "$.id", "variant"))
                .isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                F.try_variant_get("_v", "$.id", "bigint")))
            .drop("_v"))
    return rows.select("harvest_key", "page_id", "page_no", F.col("position").cast("int"),
                       "seq", "record_id", decode_surrogate_escapes(F.col("record")).alias("record"),
                       "fetched_at"), rejects


def parse_library_pages(pages: DataFrame) -> DataFrame:
    """One row per library listing page with its offset, parse result and reject reason."""
    return (pages.select("page_id", "harvest_key", "uri", "status", "body", "fetched_at")
            .withColumn("offset", query_param(F.col("uri"), "start").try_cast("int"))
            .withColumn("j", F.from_json("body", _LISTING_SCHEMA))
            .withColumn("reason", F.coalesce(_reason(
                F.col("status"),
                F.col("j").isNotNull() & F.col("j._corrupt_record").isNull(),
                F.col("j.results").isNotNull()), F.when(F.col("offset").isNull(), "no offset"))))


def scan_library_listing(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """List detail URIs of library listing pages (``/harvest?start=K``).

    Returns ``(uris, rejects)``; ``uris`` has ``harvest_key, offset, position,
    seq, uri, page_id, fetched_at``. A URI listed twice gives two rows.
    """
    parsed = parse_library_pages(pages)
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "harvest_key", "page_id", "uri", "reason")
    good = newest_per(parsed.where(F.col("reason").isNull()),
                      ["harvest_key", "offset"],
                      [F.col("fetched_at").desc(), F.col("page_id").desc()])
    window = F.trim(F.col("j.windowSize")).try_cast("int")
    page_no = F.when(window > 0, F.floor(F.col("offset") / window)).otherwise(F.col("offset"))
    rows = (good.select("harvest_key", "offset", "page_id", "fetched_at",
                        page_no.cast("long").alias("page_no"),
                        F.posexplode("j.results").alias("position", "item"))
            .where(F.col("item.uri").isNotNull())
            .select("harvest_key", "offset", F.col("position").cast("int"),
                    (F.col("page_no") * F.lit(SHIFT) + F.col("position")).alias("seq"),
                    F.col("item.uri").alias("uri"), "page_id", "fetched_at"))
    return rows, rejects


def missing_pages(parsed: DataFrame, number: str, by_offset: bool) -> DataFrame:
    """Per run, the listing pages that a full listing still lacks, as ranges of page numbers.

    ``parsed`` is as :func:`parse_book_pages` or :func:`parse_library_pages`
    give it, and ``number`` its column of page numbers: 1, 2, ... or, if
    ``by_offset``, the offsets 0, window, 2 * window, ... Total and window are
    those of the run's lowest usable page. A later failed fetch of a page takes
    nothing back. Gaps are found between neighbouring pages that exist, so no
    row is made for a missing page. Without a total and a window the other
    columns are null. ``last_full`` tells whether the highest page with results
    is full, in which case there may be more than advertised.
    """
    whole = lambda c: F.trim(c).try_cast("long")
    good = newest_per(parsed.where("reason is null"), ["harvest_key", number], [F.col("fetched_at").desc(), F.col("page_id").desc()]).select(
        "harvest_key", F.col(number).cast("long").alias("no"), whole(F.col("j.numResults")).alias("total"),
        whole(F.col("j.windowSize")).alias("window"), F.size("j.results").alias("results"))
    good = materialize_table(good, "listing-pages")
    runs = good.groupBy("harvest_key").agg(
        F.min_by(F.struct("total", "window"), "no").alias("first"),
        F.max_by("results", F.when(F.col("results") > 0, F.col("no"))).alias("last_results")).select("harvest_key", "first.*", "last_results")
    runs = runs.where("total >= 0 and window > 0")
    step = F.col("window") if by_offset else F.lit(1)
    start = F.lit(0 if by_offset else 1)
    end = start + F.expr("(total + window - 1) div window") * step  # the number after the last expected one
    bounded = runs.select("harvest_key", step.alias("step"), start.cast("long").alias("start"), end.alias("end"))
    there = good.select("harvest_key", "no").join(bounded, "harvest_key").where("no >= start and no < end and (no - start) % step = 0")
    # a gap lies between a page (or the start) and the next one (or the end)
    marks = there.select("harvest_key", "step", "no").unionByName(bounded.select("harvest_key", "step", (F.col("start") - F.col("step")).alias("no"))).unionByName(
        bounded.select("harvest_key", "step", F.col("end").alias("no")))
    after = F.lead("no").over(Window.partitionBy("harvest_key").orderBy("no"))
    gaps = marks.withColumn("next", after).where("next - no > step").groupBy("harvest_key").agg(F.array_sort(F.collect_list(
        F.struct((F.col("no") + F.col("step")).alias("first"), (F.col("next") - F.col("step")).alias("last")))).alias("missing"))
    told = runs.join(gaps, "harvest_key", "left").select(
        "harvest_key", "total", F.coalesce("missing", F.array().cast("array<struct<first:bigint,last:bigint>>")).alias("missing"),
        (F.col("last_results") >= F.col("window")).alias("last_full"))
    return parsed.select("harvest_key").distinct().join(told, "harvest_key", "left")


def is_dataset_index(uri: F.Column) -> F.Column:
    """The dataset index is the response whose URI path ends in ``/datasets``."""
    return uri.rlike(r"^[^?#]*/datasets([?#].*)?$")


def scan_dataset_index(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """List the dataset URLs named by each run's newest index response.

    Returns ``(urls, rejects)``. A run whose index is not a JSON array yields
    no rows and one reject.
    """
    idx = newest_per(
        docs.where(is_dataset_index(F.col("uri")) & (F.col("status") == 200))
        .select("response_id", "harvest_key", "uri", "body", "fetched_at"),
        ["harvest_key"], [F.col("fetched_at").desc(), F.col("response_id").desc()])
    idx = idx.withColumn("arr", F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>"))
    rejects = idx.where(F.col("arr").isNull()).select(
        "harvest_key", F.col("response_id").alias("page_id"), "uri",
        F.lit("index is not a json array").alias("reason"))
    rows = (idx.where(F.col("arr").isNotNull())
            .select("harvest_key", "response_id", "fetched_at",
                    F.posexplode("arr").alias("position", "e"))
            .where(F.schema_of_variant(F.try_variant_get("e", "$.url", "variant")) == "STRING")
            .select("harvest_key", F.col("position").cast("int"),
                    F.col("position").cast("long").alias("seq"),
                    F.try_variant_get("e", "$.url", "string").alias("url"),
                    "response_id", "fetched_at"))
    return rows, rejects


# ---- DuckDB statements over the landed tables, stating what the scans return ----

# Library listing rows: newest usable copy of each (run, offset), one row per listed URI.
SCAN_OFFSET_LISTING_SQL = """
WITH p AS (
  SELECT page_id, harvest_key, fetched_at,
    CASE WHEN regexp_matches(uri, '[?&]start=')
         THEN TRY_CAST(regexp_extract(uri, '[?&]start=([^&#]*)', 1) AS INTEGER) END AS "offset",
    CASE WHEN status = 200 AND json_valid(body) THEN
      CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
           THEN body::JSON END END AS j
  FROM library_pages),
g AS (
  SELECT *, TRY_CAST(trim(json_extract_string(j, '$.windowSize')) AS INTEGER) AS ws,
         from_json(json_extract(j, '$.results'), '[{"uri":"VARCHAR"}]') AS res
  FROM p WHERE j IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY harvest_key, "offset" ORDER BY fetched_at DESC, page_id DESC) = 1),
x AS (
  SELECT harvest_key, "offset", ws, unnest(range(len(res))) AS position, unnest(res) AS item FROM g)
SELECT harvest_key, "offset", position::INT AS position,
  (CASE WHEN ws > 0 THEN floor("offset" / ws) ELSE "offset" END)::BIGINT * 4294967296 + position AS seq,
  item.uri AS uri
FROM x WHERE item.uri IS NOT NULL"""

# Dataset index rows: newest status-200 index per run, one row per string url.
SCAN_INDEX_LISTING_SQL = """
WITH i AS (
  SELECT harvest_key, CASE WHEN json_valid(body) THEN
    CASE WHEN json_type(body) = 'ARRAY' THEN body::JSON END END AS j
  FROM dataset_docs
  WHERE regexp_matches(uri, '^[^?#]*/datasets([?#].*)?$') AND status = 200
  QUALIFY row_number() OVER (PARTITION BY harvest_key ORDER BY fetched_at DESC, response_id DESC) = 1),
e AS (
  SELECT harvest_key, unnest(range(json_array_length(j)::BIGINT)) AS position,
         unnest(from_json(j, '["JSON"]')) AS e
  FROM i WHERE j IS NOT NULL)
SELECT harvest_key, position::INT AS position, position::BIGINT AS seq,
       json_extract_string(e, '$.url') AS url
FROM e WHERE json_type(e, '$.url') = 'VARCHAR'"""

# Book catalogue rows: newest usable copy of each (run, page number) before the
# run's first empty page, one row per listed record re-serialised as compact JSON.
SCAN_PAGED_JSON_SQL = """
WITH p AS (
  SELECT page_id, harvest_key, fetched_at,
    CASE WHEN regexp_matches(uri, '[?&]page=')
         THEN TRY_CAST(regexp_extract(uri, '[?&]page=([^&#]*)', 1) AS INTEGER) END AS page_no,
    CASE WHEN status = 200 AND json_valid(body) THEN
      CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
           THEN body::JSON END END AS j
  FROM book_pages),
g AS (
  SELECT *, from_json(json_extract(j, '$.results'), '["JSON"]') AS res FROM p WHERE j IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY harvest_key, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
ends AS (SELECT harvest_key, min(page_no) AS end_page FROM g WHERE len(res) = 0 GROUP BY harvest_key),
x AS (
  SELECT g.harvest_key, g.page_id, g.page_no, unnest(range(len(res))) AS position, unnest(res) AS rec
  FROM g LEFT JOIN ends USING (harvest_key) WHERE end_page IS NULL OR page_no < end_page)
SELECT harvest_key, page_id, page_no, position::INT AS position,
  page_no::BIGINT * 4294967296 + position AS seq,
  CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(rec, '$.id')::BIGINT END
    AS record_id,
  rec::VARCHAR AS record
FROM x"""
