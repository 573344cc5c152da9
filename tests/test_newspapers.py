"""Newspaper manifests, page documents and their plain text."""

import datetime as dt
from xml.sax.saxutils import escape

import pyarrow as pa
from harvestkit.sources.manifests import scan_link_manifest

T0 = dt.datetime(2024, 1, 1)


def test_manifest_links_and_unfinished_runs(spark):
    done = "<xml><info>x</info><link>https://n.example/?a=d&amp;d=A.1</link><link> B </link><info/></xml>\n"
    cut = "<xml><info>x</info><link>https://n.example/?a=d&amp;d=C.1</link>"
    rows = [(1, "r1", "u", 200, "text/xml", done, T0), (2, "r2", "u", 200, "text/xml", cut, T0),
            (3, "r1", "u", 200, "text/xml", done, T0)]
    df = spark.createDataFrame(rows, "manifest_id long, harvest_key string, uri string, status int, "
                                     "content_type string, body string, fetched_at timestamp")
    links, fatal = scan_link_manifest(df)
    got = sorted((r.harvest_key, r.link) for r in links.collect())
    assert got == [("r1", " B "), ("r1", " B "), ("r1", "https://n.example/?a=d&d=A.1"),
                   ("r1", "https://n.example/?a=d&d=A.1")]
    seqs = {r.link: r.seq for r in links.collect()}
    assert len(set(seqs.values())) == 2
    assert [r.harvest_key for r in fatal.collect()] == ["r2"]


def test_manifest_links_are_read_as_xml():
    from harvestkit.functions.xml import manifest_links
    body = ("<xml><!-- <link>no</link> --><link>a&#38;b</link><link><![CDATA[c&d]]></link><link /><link>z</link></xml>")
    assert manifest_links(body) == ["a&b", "c&d", "", "z"]
    assert manifest_links("<xml><link>a</xml>") is None


def _page(pid, title="Page 4", html="<p>x</p>", extra=""):
    return ('<?xml version="1.0"?><PageResponse><PublicationMetadata><PublicationTitle>Chicago Packer'
            '</PublicationTitle></PublicationMetadata><DocumentMetadata><DocumentDate>9 January 1937'
            f'</DocumentDate></DocumentMetadata><Page><PageMetadata><PageID>{pid}</PageID><PageTitle>{title}'
            f'</PageTitle></PageMetadata><PageViewURL>/?a=d&amp;d={pid}</PageViewURL><PagePrevPageID>CHP.1.3'
            f'</PagePrevPageID><PageNextPageID></PageNextPageID><PageTextHTML>{escape(html)}</PageTextHTML>'
            f'</Page></PageResponse>{extra}')


def test_issue_gaps_match_brute_force(spark):
    from harvestkit.operators.profiles import newspaper_issue_gaps
    # made-up pages: (source_id, previous, next)
    pages = [("p1", None, "p2"), ("p2", "p1", "p3"), ("p3", "p2", "p9"), ("p4", "p9", "p4"),
             ("p5", "p8", None), ("p6", "p8", "p8"), ("p7", "", "p1")]

    def elements(prev, nxt):
        out = [("service", "Digitized Newspapers")]
        out += [("previousPageID", prev)] if prev else []
        out += [("nextPageID", nxt)] if nxt else []
        return out

    df = spark.createDataFrame([(s, elements(p, n)) for s, p, n in pages],
                               "source_id string, elements array<struct<name:string,value:string>>")
    harvested = {s for s, _, _ in pages}
    want = {}
    for s, p, n in pages:
        for ref in {x for x in (p, n) if x}:
            if ref not in harvested:
                want.setdefault(ref, set()).add(s)
    got = {r.page_id: r.referenced_by for r in newspaper_issue_gaps(df).collect()}
    assert got == {k: len(v) for k, v in want.items()}
