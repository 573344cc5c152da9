"""OAI-PMH page scans: ListRecords and ListSets responses to record and set rows.

Each page is parsed once, in Arrow batches (``mapInArrow``), into a page row
holding its token, counts and items. The token chain of each run is rebuilt
from page metadata alone (a few small columns per page, no bodies) by pointer
doubling over joins. The parsed items are then joined to their chain position
and exploded in parallel.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestkit.functions.text import query_param
from harvestkit.functions.xml import parse_oai_page
from harvestkit.llm.words import slices
from harvestkit.schemas import NODES
from harvestkit.session import materialize, ship_package

ITEM = T.StructType([
    T.StructField("identifier", T.StringType()),
    T.StructField("datestamp", T.StringType()),
    T.StructField("set_spec", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("spec", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nodes", NODES),
])

PARSED = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("parse_error", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("token_out", T.StringType()),
    T.StructField("list_size", T.LongType()),
    T.StructField("n_items", T.IntegerType()),
    T.StructField("items", T.ArrayType(ITEM)),
])

# An <error> with this code means an empty result, not a failure.
NO_RECORDS = "noRecordsMatch"


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def _parse_batches(batches):
    """Parse pages slice by slice: parsed items take many times the room of their page's text."""
    schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in PARSED.fields])
    for batch in (part for whole in batches for part in slices(whole, "body")):
        ids = batch.column("page_id").to_pylist()
        bodies = batch.column("body").to_pylist()
        cols = {f.name: [] for f in PARSED.fields}
        for pid, body in zip(ids, bodies):
            r = parse_oai_page(body)
            cols["page_id"].append(pid)
            cols["ok"].append(r["ok"])
            cols["parse_error"].append(r["error"])
            cols["error_code"].append(r["error_code"])
            cols["token_out"].append(r["token"])
            cols["list_size"].append(r["list_size"])
            cols["n_items"].append(len(r["items"]))
            cols["items"].append([
                {**it, "nodes": [{"name": n, "attrs": list(a.items()), "text": t}
                                 for n, a, t in it["nodes"]]}
                for it in r["items"]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols[f.name], type=schema.field(f.name).type) for f in PARSED.fields],
            schema=schema)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse status-200 pages (``page_id, body``) into :data:`PARSED` rows."""
    ship_package(pages.sparkSession)
    return pages.where(F.col("status") == 200).select("page_id", "body").mapInArrow(
        _parse_batches, PARSED)


CHAIN = T.StructType([
    T.StructField("harvest_key", T.StringType()),
    T.StructField("verb", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("chain_pos", T.LongType()),
    T.StructField("item_offset", T.LongType()),
    T.StructField("pages", T.LongType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("broken_at", T.LongType()),
    T.StructField("unreached", T.LongType()),
])


def _resolve(meta: DataFrame) -> DataFrame:
    """The page each (run, verb, token) leads to: its newest usable copy, or else its newest (ties: larger page id).

    The newest page without a token starts the chain. One aggregation with
    partial aggregation, so a token fetched many times stays cheap.
    """
    usable = (F.col("status") == 200) & F.coalesce(F.col("ok"), F.lit(False))
    return (meta.groupBy("harvest_key", "verb", "token_in")
            .agg(F.max_by(F.struct("page_id", usable.alias("usable"), "token_out",
                                   F.coalesce(F.col("n_items"), F.lit(0)).cast("long").alias("n_items")),
                          F.struct(usable.alias("usable"), "fetched_at", "page_id")).alias("r"))
            .select("harvest_key", "verb", "token_in", "r.*"))


def _links(resolved: DataFrame) -> DataFrame:
    """Each usable resolved page with how its chain goes on.

    ``step`` is ``end`` (no further token), ``missing`` (no page has the
    token), ``failed`` (the next page failed or is unparsable) or ``next``
    with ``to`` the next page.
    """
    p = resolved.where("usable").alias("p")
    q = resolved.select("harvest_key", "verb", F.col("token_in").alias("q_token"),
                        F.col("page_id").alias("q_page"), F.col("usable").alias("q_usable")).alias("q")
    j = p.join(q, (F.col("p.harvest_key") == F.col("q.harvest_key")) & (F.col("p.verb") == F.col("q.verb"))
               & (F.col("p.token_out") == F.col("q.q_token")), "left")
    step = (F.when(F.col("p.token_out").isNull() | (F.col("p.token_out") == ""), "end")
            .when(F.col("q_page").isNull(), "missing").when(~F.col("q_usable"), "failed")
            .otherwise("next"))
    return j.select(F.col("p.harvest_key").alias("harvest_key"), F.col("p.verb").alias("verb"),
                    "p.page_id", "p.token_in", "p.n_items", step.alias("step"),
                    F.when(step == "next", F.col("q_page")).alias("to"))


def token_chains(meta: DataFrame) -> DataFrame:
    """Chain position and item offset of every page of each (run, verb); see :data:`CHAIN`.

    ``meta`` has ``harvest_key, verb, page_id, token_in, token_out,
    fetched_at, status, ok, n_items``.

    A chain is a linked list (page -> page named by its token), so it is
    walked by pointer doubling rather than page by page in one task. Level k
    holds, for every usable page, an edge to itself and an edge to the page
    2**k steps ahead with the items passed over; it is built by one self-join
    of level k-1 and checkpointed, because that join reads level k-1 twice.
    The pages reachable from each start are then enumerated from the top
    level down, one join per level. That is O(log n) joins for a chain of n
    pages and no run is ever held by one task. A page met again (a token
    cycle) ends the chain before the repeat, as a break.
    """
    links = _links(_resolve(meta))
    most = links.groupBy("harvest_key", "verb").count().agg(F.max("count")).first()[0] or 0
    levels = max(1, int(most).bit_length())          # 2**levels > usable pages of any chain
    stay = links.select(F.col("page_id").alias("src"), F.col("page_id").alias("dst"),
                        F.lit(0).cast("long").alias("steps"), F.lit(0).cast("long").alias("items"))
    hop = links.where(F.col("step") == "next").select(
        F.col("page_id").alias("src"), F.col("to").alias("dst"), F.lit(1).cast("long").alias("steps"),
        F.col("n_items").alias("items"))
    tables = [materialize(stay.unionByName(hop))]
    for _ in range(1, levels):
        prev = tables[-1]
        a, b = prev.where("steps > 0").alias("a"), prev.where("steps > 0").alias("b")
        ahead = a.join(b, F.col("a.dst") == F.col("b.src")).select(
            F.col("a.src"), F.col("b.dst"), (F.col("a.steps") + F.col("b.steps")).alias("steps"),
            (F.col("a.items") + F.col("b.items")).alias("items"))
        tables.append(materialize(prev.where("steps = 0").unionByName(ahead)))
    path = links.where(F.col("token_in").isNull()).select(
        "harvest_key", "verb", F.col("page_id").alias("node"), F.lit(0).cast("long").alias("pos"),
        F.lit(0).cast("long").alias("off"))
    for k in range(levels - 1, -1, -1):
        e = tables[k]
        path = path.join(e, path["node"] == e["src"]).select(
            "harvest_key", "verb", F.col("dst").alias("node"), (F.col("pos") + F.col("steps")).alias("pos"),
            (F.col("off") + F.col("items")).alias("off"))
    path = materialize(path)
    cut = _cycle_cut(path)
    chain = (path.join(cut, ["harvest_key", "verb"], "left")
             .where(F.col("cut").isNull() | (F.col("pos") < F.col("cut"))))
    last = (chain.groupBy("harvest_key", "verb")
            .agg(F.count(F.lit(1)).alias("pages"), F.max_by("node", "pos").alias("last_node"),
                 F.first("cut").alias("cut")))
    ends = last.join(links.select(F.col("page_id").alias("last_node"), "step"), "last_node", "left")
    summary = ends.select(
        "harvest_key", "verb", F.col("pages").cast("long").alias("pages"),
        (F.col("cut").isNull() & (F.col("step") == "end")).alias("complete"),
        F.when(F.col("cut").isNotNull() | (F.col("step") != "end"), F.col("pages")).cast("long")
        .alias("broken_at"))
    totals = meta.groupBy("harvest_key", "verb").agg(F.count(F.lit(1)).alias("_total"))
    runs = (totals.join(summary, ["harvest_key", "verb"], "left")
            .select("harvest_key", "verb", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
                    F.coalesce("complete", F.lit(False)).alias("complete"),
                    F.when(F.col("pages").isNull(), F.lit(0)).otherwise(F.col("broken_at"))
                    .cast("long").alias("broken_at"),
                    (F.col("_total") - F.coalesce("pages", F.lit(0))).cast("long").alias("unreached")))
    positions = chain.select(F.col("node").alias("page_id"), (F.col("pos") + 1).alias("chain_pos"),
                             F.col("off").alias("item_offset"))
    return (meta.select("harvest_key", "verb", "page_id")
            .join(positions, "page_id", "left").join(runs, ["harvest_key", "verb"], "left")
            .select(*[f.name for f in CHAIN.fields]))


def _cycle_cut(path: DataFrame) -> DataFrame:
    """Per (run, verb) whose walk meets a page again: the first position of a repeat.

    The chain ends just before it, as a break.
    """
    firsts = path.groupBy("harvest_key", "verb", "node").agg(F.min("pos").alias("first"))
    return (path.join(firsts, ["harvest_key", "verb", "node"])
            .where(F.col("pos") > F.col("first"))
            .groupBy("harvest_key", "verb").agg(F.min("pos").alias("cut")))


def scan_oai(pages: DataFrame) -> DataFrame:
    """Parse all OAI pages once and attach their chain position.

    One row per page: the landed columns (without body), the parse result and
    the chain columns. The parse is checkpointed because both the chain walk
    and the item explode read it.
    """
    base = pages.select("page_id", "harvest_key", "verb", "uri", "status", "fetched_at",
                        F.try_url_decode(query_param(F.col("uri"), "resumptionToken"))
                        .alias("token_in"))
    parsed = materialize(parse_pages(pages))
    meta = base.join(parsed, "page_id", "left")
    chains = token_chains(meta.select("harvest_key", "verb", "page_id", "token_in", "token_out",
                                      "fetched_at", "status", "ok", "n_items"))
    return meta.join(chains.drop("harvest_key", "verb"), "page_id", "left")


def page_errors(scanned: DataFrame) -> DataFrame:
    """One error row per failed, unparsable or error-coded page (noRecordsMatch excepted)."""
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("http "), F.col("status").cast("string")))
              .when(~F.col("ok"), F.concat(F.lit("malformed: "), F.col("parse_error")))
              .when(F.col("error_code").isNotNull() & (F.col("error_code") != NO_RECORDS),
                    F.concat(F.lit("oai error "), F.col("error_code"))))
    return scanned.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "harvest_key", "verb", "page_id", "uri", "reason")


def _chain_items(scanned: DataFrame, verb: str) -> DataFrame:
    return (scanned.where((F.col("verb") == verb) & F.col("chain_pos").isNotNull())
            .select("harvest_key", "page_id", "fetched_at", "item_offset",
                    F.posexplode("items").alias("pos", "item"))
            .withColumn("position", F.col("item_offset") + F.col("pos"))
            .drop("item_offset", "pos"))


def oai_records(scanned: DataFrame) -> DataFrame:
    """Records of each run's ListRecords chain, in chain order.

    Columns: ``harvest_key, position, identifier, datestamp, set_spec,
    deleted, nodes, page_id, fetched_at``. Records without an identifier are
    included; callers quarantine them.
    """
    return _chain_items(scanned, "ListRecords").select(
        "harvest_key", "position", "item.identifier", "item.datestamp", "item.set_spec",
        "item.deleted", "item.nodes", "page_id", "fetched_at")


def oai_sets(scanned: DataFrame) -> DataFrame:
    """Sets of each run's ListSets chain: ``harvest_key, position, spec, name, nodes``."""
    return _chain_items(scanned, "ListSets").select(
        "harvest_key", "position", "item.spec", "item.name",
        F.coalesce(F.col("item.nodes"), F.array().cast(NODES)).alias("nodes"),
        "page_id", "fetched_at")


def chain_report(scanned: DataFrame) -> DataFrame:
    """One row per (run, verb): chain length, completeness, break point, unreached pages."""
    return scanned.select("harvest_key", "verb", "pages", "complete", "broken_at",
                          "unreached").dropDuplicates(["harvest_key", "verb"])


def chain_pages(scanned: DataFrame) -> DataFrame:
    """Each page of the chains with its position (from 1), its items and the items before it."""
    return scanned.where(F.col("chain_pos").isNotNull()).select(
        "harvest_key", "verb", F.col("chain_pos").alias("position"), "page_id",
        F.col("n_items").cast("long").alias("items"), "item_offset")
