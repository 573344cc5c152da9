"""OAI-PMH pages: parsing, token chains, element rules and repository entities."""

import datetime as dt
import os
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import functions as F

from harvestkit.functions.xml import parse_oai_page
from harvestkit.llm.words import SLICE_BYTES
from harvestkit.sources.oai import _parse_batches, chain_pages, chain_report, oai_records, scan_oai

NS = 'xmlns="http://www.openarchives.org/OAI/2.0/"'
DIM = 'xmlns:dim="http://www.dspace.org/xmlns/dspace/dim"'


def record(ident, date, fields, deleted=False, specs=("com_10_1",)):
    status = ' status="deleted"' if deleted else ""
    head = f"<header{status}><identifier>{ident}</identifier><datestamp>{date}</datestamp>" + \
        "".join(f"<setSpec>{s}</setSpec>" for s in specs) + "</header>"
    if deleted:
        return f"<record>{head}</record>"
    body = "".join(f'<dim:field {a}>{t}</dim:field>' for a, t in fields)
    return f"<record>{head}<metadata><dim:dim {DIM}>{body}</dim:dim></metadata></record>"


def page(records, token=None, size=None):
    tok = ""
    if token is not None:
        attr = f' completeListSize="{size}"' if size is not None else ""
        tok = f"<resumptionToken{attr}>{token.replace('&', '&amp;')}</resumptionToken>"
    return f'<?xml version="1.0"?><OAI-PMH {NS}><ListRecords>{"".join(records)}{tok}</ListRecords></OAI-PMH>'


R1 = record("oai:x:77/812", "2020-01-27T11:42:07Z", [
    ('mdschema="dc" element="creator"', "Quill, Ada"),
    ('schema="dc" element="identifier" qualifier="uri"', "http://handle.example/77/812"),
    ('mdschema="dc" element="format" qualifier="mimetype"', "application/pdf"),
    ('mdschema="dc" element="date" qualifier="accessioned"', "2020"),
    ('mdschema="dc" element="description"', "a <b>bold</b>\n line"),
    ('mdschema="dc" element="subject"', ""),
])
R2 = record("oai:x:10/4", "2021-01-01", [('schema="dc" element="identifier" qualifier="uri"', "urn:nothing")])
R3 = record("oai:x:10/5", "2019-01-01T00:00:00Z", [], deleted=True)

COLS = ("page_id long, harvest_key string, verb string, uri string, status int, content_type string, "
        "body string, fetched_at timestamp")
T0 = dt.datetime(2024, 1, 1)
BASE = "https://repo.example/oai/request?verb=ListRecords"


def _pages(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_parse_page_nodes_and_errors():
    p = parse_oai_page(page([R1], token="a|b&c", size=2))
    assert p["ok"] and p["token"] == "a|b&c" and p["list_size"] == 2
    nodes = p["items"][0]["nodes"]
    assert nodes[4] == ("dim:field", {"mdschema": "dc", "element": "description"}, "a bold\n line")
    bad = parse_oai_page(page([R1]) + "<trailing/>")
    assert not bad["ok"] and bad["items"] == []
    err = parse_oai_page(f'<OAI-PMH {NS}><error code="noRecordsMatch">none</error></OAI-PMH>')
    assert err["ok"] and err["error_code"] == "noRecordsMatch"
    dtd = parse_oai_page('<!DOCTYPE x [<!ENTITY a "b">]><x>&a;</x>')
    assert not dtd["ok"]


def test_pages_of_a_large_batch_are_parsed_a_few_at_a_time():
    body = page([R1] * 200)
    n = 10 * SLICE_BYTES // len(body)
    bodies = [body] * n + [None, "<cut", ""]
    parsed = list(_parse_batches([pa.record_batch([pa.array(range(n + 3)), pa.array(bodies)], ["page_id", "body"])]))
    assert max(len(b) for b in parsed) * len(body) <= SLICE_BYTES + 3 * len(body)
    rows = [r for b in parsed for r in b.select(["page_id", "ok", "n_items"]).to_pylist()]
    assert [r["page_id"] for r in rows] == list(range(n + 3))
    assert [(r["ok"], r["n_items"]) for r in rows] == [(True, 200)] * n + [(False, 0)] * 3


def test_chain_positions_and_breaks(spark):
    tok = "t/1|x&y"
    rows = [
        (1, "r", "ListRecords", f"{BASE}&metadataPrefix=dim", 200, "text/xml", page([R1, R3], tok, 3), T0),
        (2, "r", "ListRecords", f"https://repo.example/oai/request?verb=ListRecords&resumptionToken={quote(tok, safe='')}",
         200, "text/xml", page([R2], ""), T0 + dt.timedelta(seconds=1)),
        (3, "r", "ListRecords", f"{BASE}&resumptionToken=zzz", 200, "text/xml", page([R2]), T0),
        (4, "s", "ListRecords", f"{BASE}&metadataPrefix=dim", 200, "text/xml", page([R1], "next"), T0),
        (5, "s", "ListRecords", f"{BASE}&resumptionToken=next", 500, "text/html", "oops", T0),
    ]
    scanned = scan_oai(_pages(spark, rows))
    chains = {(r.harvest_key, r.verb): r for r in chain_report(scanned).collect()}
    assert (chains[("r", "ListRecords")].pages, chains[("r", "ListRecords")].complete,
            chains[("r", "ListRecords")].unreached) == (2, True, 1)
    s = chains[("s", "ListRecords")]
    assert (s.pages, s.complete, s.broken_at) == (1, False, 1)
    assert sorted(map(tuple, chain_pages(scanned).collect())) == [
        ("r", "ListRecords", 1, 1, 2, 0), ("r", "ListRecords", 2, 2, 1, 2), ("s", "ListRecords", 1, 4, 1, 0)]
    recs = sorted((r.harvest_key, r.position, r.identifier, r.deleted) for r in oai_records(scanned).collect())
    assert recs == [("r", 0, "oai:x:77/812", False), ("r", 1, "oai:x:10/5", True),
                    ("r", 2, "oai:x:10/4", False), ("s", 0, "oai:x:77/812", False)]


META = ("harvest_key string, verb string, page_id long, token_in string, token_out string, "
        "fetched_at timestamp, status int, ok boolean, n_items int")


def _usable(r):
    return r["status"] == 200 and bool(r["ok"])


def _walk_brute_force(rows):
    """Follow each (run, verb) chain one page at a time, as a single reader would."""
    groups = {}
    for r in rows:
        groups.setdefault((r["harvest_key"], r["verb"]), []).append(r)
    out = {}
    for key, pages in groups.items():
        pages = sorted(pages, key=lambda r: (r["fetched_at"], r["page_id"]), reverse=True)
        starts = [r for r in pages if r["token_in"] is None]
        by_token = {}
        for r in pages:
            if r["token_in"] is not None:
                by_token.setdefault(r["token_in"], r)
        chain, complete, broken_at, seen, offset = [], False, None, set(), 0
        cur = starts[0] if starts and _usable(starts[0]) else None
        if cur is None:
            broken_at = 0
        while cur is not None:
            seen.add(cur["page_id"])
            chain.append((cur["page_id"], len(chain) + 1, offset))
            offset += cur["n_items"] or 0
            tok = cur["token_out"]
            if not tok:
                complete = True
                break
            nxt = by_token.get(tok)
            if nxt is None or nxt["page_id"] in seen or not _usable(nxt):
                broken_at = len(chain)
                break
            cur = nxt
        pos = {pid: (p, off) for pid, p, off in chain}
        for r in pages:
            p, off = pos.get(r["page_id"], (None, None))
            out[r["page_id"]] = (key[0], key[1], r["page_id"], p, off, len(chain), complete, broken_at,
                                 len(pages) - len(chain))
    return out


def _chains_agree(spark, df):
    from harvestkit.sources.oai import token_chains
    want = _walk_brute_force([r.asDict() for r in df.collect()])
    assert {r.page_id: tuple(r) for r in token_chains(df).collect()} == want


def test_chain_walk_over_long_and_short_chains(spark):
    from harvestkit.sources.oai import token_chains
    rows = [("big", "ListRecords", i, None if i == 0 else f"t{i}", f"t{i + 1}" if i < 5 else "",
             T0, 200, True, 2) for i in range(6)]
    rows += [("small", "ListSets", 100, None, "", T0, 200, True, 3)]
    df = spark.createDataFrame(rows, META)
    got = {r.page_id: (r.chain_pos, r.item_offset, r.pages, r.complete) for r in token_chains(df).collect()}
    assert got[5] == (6, 10, 6, True) and got[100] == (1, 0, 1, True)


def test_chain_walk_matches_brute_force_on_odd_chains(spark):
    def t(s):
        return T0 + dt.timedelta(seconds=s)

    rows = [
        # a: start -> A -> B -> end, with an older copy of token A that must lose
        ("a", "ListRecords", 1, None, "A", t(0), 200, True, 3),
        ("a", "ListRecords", 2, "A", "B", t(2), 200, True, 4),
        ("a", "ListRecords", 3, "A", "X", t(1), 200, True, 9),
        ("a", "ListRecords", 4, "B", "", t(3), 200, True, 2),
        # b: a token cycle A -> B -> A
        ("b", "ListRecords", 10, None, "A", t(0), 200, True, 1),
        ("b", "ListRecords", 11, "A", "B", t(0), 200, True, 1),
        ("b", "ListRecords", 12, "B", "A", t(0), 200, True, 1),
        # c: the next page failed; d: the next page is missing; e: no start; f: failed start
        ("c", "ListSets", 20, None, "N", t(0), 200, True, 5),
        ("c", "ListSets", 21, "N", None, t(0), 500, None, None),
        ("d", "ListSets", 30, None, "gone", t(0), 200, True, 5),
        ("e", "ListSets", 40, "A", None, t(0), 200, True, 5),
        ("f", "ListSets", 50, None, "A", t(0), 200, False, 0),
        ("f", "ListSets", 51, "A", None, t(0), 200, True, 7),
        # g: two starts (newest wins), two pages naming the same next page, a self loop
        ("g", "ListRecords", 60, None, "S", t(0), 200, True, 1),
        ("g", "ListRecords", 61, None, "A", t(5), 200, True, 2),
        ("g", "ListRecords", 62, "A", "B", t(0), 200, True, 3),
        ("g", "ListRecords", 63, "S", "B", t(0), 200, True, 4),
        ("g", "ListRecords", 64, "B", "C", t(0), 200, True, 5),
        ("g", "ListRecords", 65, "C", "C2", t(0), 200, True, 6),
        ("g", "ListRecords", 66, "C2", "C2", t(0), 200, True, 7),
    ]
    _chains_agree(spark, spark.createDataFrame(rows, META))


def test_chain_walk_matches_brute_force_on_tables(spark, data_root):
    from harvestkit.sources.landed import read_table
    from harvestkit.sources.oai import parse_pages
    from harvestkit.functions.text import query_param
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        pages = read_table(spark, root, "oai_pages")
        base = pages.select("page_id", "harvest_key", "verb", "status", "fetched_at",
                            F.try_url_decode(query_param(F.col("uri"), "resumptionToken")).alias("token_in"))
        meta = (base.join(parse_pages(pages), "page_id", "left")
                .select("harvest_key", "verb", "page_id", "token_in", "token_out", "fetched_at", "status",
                        "ok", "n_items"))
        _chains_agree(spark, meta)
