"""Runs into a sink, their ledger, and what the sink's recorded answers say. All rows are made up for the tests."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from harvestkit.operators.delivery import settle_deliveries
from harvestkit.plans import outcomes as out
from harvestkit.plans import runs
from harvestkit.sources.landed import read_table

T0 = dt.datetime(2024, 1, 1)
PLACE = "place struct<a:long,b:long,c:long>"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_one_outcome_per_sent_document(spark):
    documents = [("open", x) for x in ("stored", "resent", "taken_back", "refused", "silent")] + [
        ("closed", x) for x in ("before", "closing", "after", "unsent", "refused")] + [(None, "no_run")]
    answers = [
        ("open", "stored", 204, 1), ("open", "resent", 502, 1), ("open", "resent", 204, 9), ("open", "taken_back", 204, 1),
        ("open", "taken_back", 500, 3), ("open", "refused", 409, 1), ("open", "refused", 400, 2), ("open", "refused", 400, 2),
        ("closed", "before", 204, 4), ("closed", "closing", 480, 5), ("closed", "after", 204, 6), ("closed", "unsent", 481, 7),
        ("closed", "refused", 400, 3), ("closed", "refused", 204, 8), ("open", "of_no_document", 204, 1)]
    got = settle_deliveries(
        spark.createDataFrame(documents, "harvest_key string, sink_id string"),
        spark.createDataFrame([(k, i, s, at(m)) for k, i, s, m in answers], "harvest_key string, sink_id string, status int, received_at timestamp"))
    assert {(r.harvest_key, r.sink_id): (r.outcome, r.http_status, r.answers, r.late) for r in got.collect()} == {
        ("open", "stored"): ("succeeded", 204, 1, 0), ("open", "resent"): ("succeeded", 204, 2, 0),
        ("open", "taken_back"): ("succeeded", 204, 2, 0), ("open", "refused"): ("sink_error", 400, 3, 0),
        ("open", "silent"): ("sink_error", None, 0, 0), ("closed", "before"): ("succeeded", 204, 1, 0),
        ("closed", "closing"): ("skipped", 480, 1, 0), ("closed", "after"): ("skipped", None, 0, 1),
        ("closed", "unsent"): ("skipped", None, 0, 1), ("closed", "refused"): ("sink_error", 400, 1, 1),
        (None, "no_run"): ("sink_error", None, 0, 0)}


def planned_rows(spark):
    rows = []
    for i in range(12):  # run, outcome, place, last change, whether it must be dated
        rows.append(("capped", f"r{i}", "source_error" if i == 3 else "skipped" if i == 1 else "succeeded", i, at(i), False))
        rows.append(("free", f"r{i}", "succeeded", i, None, i % 2 == 0))
    rows.append(("capped", "r5", "succeeded", 20, None, False))
    kind = f"service_key string, harvest_key string, record string, outcome string, sink_id string, reason string, {PLACE}, modified timestamp, dated boolean, document string"
    return spark.createDataFrame([("s", k, r, o, r if o == "succeeded" else None, None, (p, 0, 0), m, d, f"{r}@{p}") for k, r, o, p, m, d in rows], kind)


def test_start_dates_and_limits(spark):
    settings = spark.createDataFrame([("capped", at(2), 4), ("free", at(2), None), ("nothing", None, 3)], "harvest_key string, since timestamp, cap long")
    planned = out.plan_runs(planned_rows(spark), settings)
    capped = {r.place.a: r.outcome for r in planned.where("harvest_key = 'capped'").collect()}
    assert capped == {0: "older", 1: "older", 2: "succeeded", 3: "source_error", 4: "succeeded", 5: "succeeded",
                      **{i: "beyond_cap" for i in (6, 7, 8, 9, 10, 11, 20)}}
    counts = {r.harvest_key: tuple(r)[1:] for r in out.count_run_outcomes(planned, settings).collect()}
    assert counts == {"capped": (13, 2, 0, 3, 1, 7), "free": (12, 6, 0, 6, 0, 0), "nothing": (0, 0, 0, 0, 0, 0)}


def test_a_resumed_run_delivers_nothing_twice(spark, tmp_path):
    sent, down = [], {"r2", "r7"}

    def sink(documents):
        answers = []
        for r in documents.collect():
            sent.append((r.harvest_key, r.id, r.json))
            status = 480 if (r.harvest_key, r.id) == ("free", "r4") else 503 if r.id in down else 204
            answers.append((r.id, r.harvest_key, "succeeded" if status == 204 else "sink_error", status, None, at(len(sent)), status == 480))
        return spark.createDataFrame(answers, "id string, harvest_key string, outcome string, http_status int, error string, ts timestamp, closes_run boolean")

    settings = spark.createDataFrame([], "harvest_key string, since timestamp, cap long")
    planned = out.plan_runs(planned_rows(spark), settings)
    first = {(r.harvest_key, r.record): (r.outcome, r.reason) for r in out.deliver_planned(planned, sink, f"{tmp_path}/ledger", 4).collect()}
    assert len(sent) == len(set(sent)) and ("capped", "r5", "r5@20") in sent and ("capped", "r5", "r5@5") not in sent
    assert first["capped", "r2"] == ("sink_error", "http 503") and first["capped", "r0"] == ("succeeded", None)
    free = Counter(o for (run, _), (o, _) in first.items() if run == "free")
    assert free["skipped"] == 12 - len([s for s in sent if s[0] == "free"]) and sum(free.values()) == 12

    before, down = list(sent), set()
    again = {(r.harvest_key, r.record): r.outcome for r in out.deliver_planned(planned, sink, f"{tmp_path}/ledger", 4).collect()}
    assert {s[:2] for s in sent[len(before):]} == {("capped", "r2"), ("capped", "r7")}  # and nothing for the closed run
    assert again["capped", "r2"] == "succeeded" and again["free", "r4"] == "sink_error"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_account_for_all_listed_records(spark, data_root, tmp_path, folder):
    root = os.path.join(data_root, folder)
    listed = Counter(r.harvest_key for r in out.harvest_dry_run(spark, root).select("harvest_key").collect())
    got = {r.harvest_key: r for r in out.run_harvests(spark, root).collect()}
    settings = {r.harvest_key: r for r in runs.latest_run_settings(spark, root).collect()}
    assert set(got) == set(settings) | set(listed)
    for key, r in got.items():
        assert r.listed == listed[key] == r.older + r.skipped + r.succeeded + r.failed + r.beyond_cap
        s = settings.get(key)
        assert not r.older or s.since is not None
        assert not r.beyond_cap or r.succeeded + r.failed == s.cap

    def accept(documents):
        return documents.select("id", "harvest_key", F.lit("succeeded").alias("outcome"), F.lit(204).alias("http_status"),
                                F.lit(None).cast("string").alias("error"), F.current_timestamp().alias("ts"), F.lit(False).alias("closes_run"))
    into = {r.harvest_key: r for r in out.run_harvests(spark, root, accept, f"{tmp_path}/out").collect()}
    assert into == got
    delivered = spark.read.parquet(f"{tmp_path}/out/deliveries")
    assert delivered.count() == delivered.select("harvest_key", "id").distinct().count() > 0
    assert spark.read.parquet(f"{tmp_path}/out/status").count() == len(got)


def test_attempts_count_once_for_a_record(spark):
    expected = [("r", "twice"), ("r", "twice"), ("r", "by uri"), ("r", "never"), ("r", "surplus"), ("other", "twice"), ("r", None)]
    attempts = [("r", "twice", "by uri"), ("r", "gone", "by uri"), ("r", "surplus", "x"), ("r", "surplus", "x"), ("other", "twice", None), ("r", None, None)]
    got = out.missing_attempts(spark.createDataFrame(expected, "harvest_key string, id string"),
                               spark.createDataFrame(attempts, "harvest_key string, sink_id string, source_uri string"))
    rows = {(r.harvest_key, r.id): (r.expected, r.attempted, r.missing) for r in got.collect()}
    assert rows == {("r", "twice"): (2, 1, 1), ("r", "never"): (1, 0, 1), ("r", None): (1, 0, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_listing_pages(spark, data_root, folder):
    """Against a plain version that names every expected page."""
    from urllib.parse import parse_qs, urlparse
    root, want = os.path.join(data_root, folder), {}
    for listing, table, key in (("books", "book_pages", "page"), ("library", "library_pages", "start")):
        pages = {}
        for r in read_table(spark, root, table).select("harvest_key", "page_id", "uri", "status", "body", "fetched_at").collect():
            own = pages.setdefault(r.harvest_key, {})
            try:
                no, body = int(parse_qs(urlparse(r.uri).query)[key][0]), json.loads(r.body)
                if r.status == 200 and isinstance(body["results"], list):
                    own[no] = max(own.get(no, (T0.replace(year=1, tzinfo=r.fetched_at.tzinfo), -1, None)), (r.fetched_at, r.page_id, body), key=lambda x: x[:2])
            except (KeyError, TypeError, ValueError):
                pass
        for run, own in pages.items():
            want[listing, run] = (None, None, None)
            try:
                total, window = (int(own[min(own)][2][k]) for k in ("numResults", "windowSize"))
            except (KeyError, TypeError, ValueError):
                continue
            if total < 0 or window <= 0:
                continue
            expected = range(1, -(-total // window) + 1) if listing == "books" else range(0, total, window)
            ranges = []
            for no in expected:
                if no not in own:
                    if ranges and ranges[-1][1] == no - expected.step:
                        ranges[-1][1] = no
                    else:
                        ranges.append([no, no])
            full = [no for no in own if own[no][2]["results"]]
            want[listing, run] = (total, [tuple(x) for x in ranges], len(own[max(full)][2]["results"]) >= window if full else None)
    got = {(r.listing, r.harvest_key): (r.total, None if r.missing is None else [tuple(x) for x in r.missing], r.last_full)
           for r in runs.pages_to_refetch(spark, root).collect()}
    assert got == want and any(v[1] for v in want.values())
