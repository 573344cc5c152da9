"""Live OAI-PMH paging, with a plain function in place of a repository."""

import datetime as dt
from urllib.parse import parse_qs, urlsplit

from harvestkit.sources.oai import chain_report, oai_records, scan_oai
from harvestkit.sources.oai_live import Slice, date_slices, request_pages


def _repository():
    """Three pages of two records for each range of dates; every second request for a page fails."""
    tried = {}

    def page(ids, token):
        # made up: the smallest page that lists records
        records = "".join(f"<record><header><identifier>{i}</identifier></header></record>" for i in ids)
        return (f'<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/"><ListRecords>{records}'
                f"<resumptionToken>{token}</resumptionToken></ListRecords></OAI-PMH>")

    def get(uri, timeout):
        asked = {k: v[0] for k, v in parse_qs(urlsplit(uri).query).items()}
        tried[uri] = tried.get(uri, 0) + 1
        if asked.get("from") == "down" or tried[uri] % 2:
            return 503, "text/plain", "busy"
        start, n = asked["resumptionToken"].split("&") if "resumptionToken" in asked else (asked["from"], "0")
        if start == "loop":
            return 200, "text/xml", page(["again"], "loop&amp;1")
        n = int(n)
        return 200, "text/xml", page([f"{start}:{2 * n}", f"{start}:{2 * n + 1}"], f"{start}&amp;{n + 1}" if n < 2 else "")
    return get


def test_each_slice_is_followed_to_its_end(spark):
    slices = date_slices("r", "https://repository.example/oai", dt.date(2024, 1, 1), dt.date(2024, 1, 5), 2)
    assert [(s.since, s.until) for s in slices] == [("2024-01-01", "2024-01-02"), ("2024-01-03", "2024-01-04"), ("2024-01-05", "2024-01-05")]
    pages = request_pages(spark, slices, _repository(), wait_s=0)
    assert pages.rdd.getNumPartitions() == 3
    scanned = scan_oai(pages.cache())
    assert sorted((r.harvest_key, r.position, r.identifier) for r in oai_records(scanned).collect()) == [
        (s.harvest_key, n, f"{s.since}:{n}") for s in slices for n in range(6)]
    assert all(r.complete and r.pages == 3 for r in chain_report(scanned).collect())


def test_failing_and_circling_slices_end_with_an_error(spark):
    slices = [Slice("a", "https://repository.example/oai", since="down"), Slice("b", "https://repository.example/oai", since="loop")]
    got = request_pages(spark, slices, _repository(), tries=2, wait_s=0).collect()
    assert [(r.status, r.body) for r in got if r.harvest_key == "a"] == [(503, "busy")]
    assert [r.error is None for r in got if r.harvest_key == "b"] == [True, False]

    def unreachable(uri, timeout):
        raise OSError("no route")
    row, = request_pages(spark, slices[:1], unreachable, tries=2, wait_s=0).collect()
    assert (row.status, row.error) == (0, "OSError: no route")
    assert request_pages(spark, [], unreachable).count() == 0
