"""Run arithmetic: reconciliation, lifecycle, limits, progress and messages."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from harvestkit.operators import accounting as acc
from harvestkit.operators.ranking import _ranged, rank_in_groups, top_k_per_group

T0 = dt.datetime(2024, 1, 1)


def _settings(spark, rows):
    return spark.createDataFrame(rows, "harvest_key string, cap long")


def test_reconcile_cases(spark):
    # (key, reported, cap, succeeded, failed, skipped, lifecycle) -> (num_failed, message?)
    cases = [
        ("capped", 10, 5, 5, 0, 0, "SUCCEEDED", 0, False),
        ("empty", 0, None, 0, 0, 0, "SUCCEEDED", 0, False),
        ("too_high", 3, None, 2, 1, 0, "SUCCEEDED", 1, False),
        ("too_low", 2, None, 3, 0, 0, "SUCCEEDED", 0, False),
        ("unknown", -1, None, 2, 0, 0, "SUCCEEDED", 0, False),
        ("abort_2_1", 50, None, 2, 1, 0, "ABORTED", 48, True),
        ("abort_cap", 50, 5, 2, 0, 0, "ABORTED", 3, True),
        ("end_nothing", 50, None, 0, 0, 0, "SUCCEEDED", 50, True),
        ("end_cap", 50, 5, 2, 1, 0, "SUCCEEDED", 3, True),
        ("failed_run", 50, None, 0, 0, 0, "FAILED", 0, False),
        ("skips", 10, None, 8, 0, 2, "SUCCEEDED", 0, False),
    ]
    settings = _settings(spark, [(c[0], c[2]) for c in cases])
    reported = spark.createDataFrame([(c[0], c[1]) for c in cases], "harvest_key string, num_reported long")
    outcomes = spark.createDataFrame([(c[0], c[3], c[4], c[5]) for c in cases],
                                     "harvest_key string, num_succeeded long, num_failed long, num_skipped long")
    life = spark.createDataFrame([(c[0], c[6]) for c in cases], "harvest_key string, lifecycle string")
    got = {r.harvest_key: r for r in acc.reconcile_harvest(settings, reported, outcomes, life).collect()}
    for key, *_, failed, has_msg in cases:
        assert got[key].num_failed == failed, key
        assert (got[key].message is not None) == has_msg, key
    assert got["abort_2_1"].message == "47 records were not harvested"
    assert got["end_cap"].message == "2 records were expected (5) but not found (3)"


def test_lifecycle_precedence(spark):
    runs = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",), ("f",)], "harvest_key string")
    ev = spark.createDataFrame([
        (1, "a", T0, "started", None), (2, "a", T0, "fatal", "x"),
        (3, "b", T0, "started", None), (4, "b", T0, "closed", None), (5, "b", T0, "ended", None),
        (6, "c", T0, "started", None), (7, "c", T0, "ended", None), (8, "c", T0, "ended", None),
        (9, "d", T0, "started", None), (10, "d", T0, "started", None),
        (11, "f", T0, "ended", None),
    ], "event_id long, harvest_key string, ts timestamp, event string, message string")
    got = {r.harvest_key: (r.lifecycle, r.closed) for r in acc.derive_lifecycle(runs, ev).collect()}
    assert got == {"a": ("FAILED", True), "b": ("ABORTED", True), "c": ("SUCCEEDED", True),
                   "d": ("RUNNING", False), "e": ("NEW", False), "f": ("SUCCEEDED", True)}


ATT = ("attempt_id long, harvest_key string, seq long, ts timestamp, logged_at timestamp, "
       "sink_id string, source_uri string, outcome string, err_stage string, err_kind string, "
       "err_message string, http_method string, http_uri string, http_status int, "
       "request_body string, response_body string")


def _attempts(spark, rows):
    full = [(i, k, s, T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(seconds=i), None, None, o,
             None, None, m, None, None, None, None, None) for i, k, s, o, m in rows]
    return spark.createDataFrame(full, ATT)


def test_limit_counts_failures_and_keeps_uncapped_runs(spark):
    rows = [(i, "a", 100 - i, "source_error" if i % 3 == 0 else "succeeded", None) for i in range(10)]
    rows += [(100 + i, "b", i, "succeeded", None) for i in range(4)]
    att = _attempts(spark, rows)
    att = att.unionByName(att)   # every row logged twice
    settings = _settings(spark, [("a", 3), ("b", None)])
    kept = acc.limit_entities(att, settings)
    got = sorted((r.harvest_key, r.seq) for r in kept.collect())
    assert got == [("a", 91), ("a", 92), ("a", 93)] + [("b", i) for i in range(4)]


def test_progress_checkpoints(spark):
    rows = [(i, "a", i, "succeeded" if i % 2 else "sink_error", None) for i in range(1, 61)]
    att = _attempts(spark, rows)
    totals = spark.createDataFrame([("a", 50), ("z", -1)], "harvest_key string, num_reported long")
    runs = spark.createDataFrame([("a",), ("z",)], "harvest_key string")
    got = {(r.harvest_key, r.n): r for r in acc.harvest_progress(att, totals, runs).collect()}
    assert sorted(got) == [("a", 0), ("a", 25), ("a", 50), ("a", 60), ("z", 0)]
    assert got[("a", 25)].succeeded == 13 and got[("a", 25)].failed == 12
    assert got[("a", 25)].percent == "50.00%"
    assert got[("a", 60)].percent == "120.00%"
    assert got[("z", 0)].percent == "?%"


def test_percent_format(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (0, 0)], "n long, t long")
    assert [r.p for r in df.select(acc.percent(F.col("n"), F.col("t")).alias("p")).collect()] == \
        ["50.00%", "33.33%", "?%"]


def test_recent_messages_keeps_newest_k_oldest_first(spark):
    rows = [(i, "a", i, "source_error", f"m{i}") for i in range(120)]
    att = _attempts(spark, rows)
    ev = spark.createDataFrame([(1, "b", T0, "started", None)],
                               "event_id long, harvest_key string, ts timestamp, event string, message string")
    got = {r.harvest_key: r.messages for r in acc.recent_messages(att, ev, k=100).collect()}
    assert got["a"] == [f"m{i}" for i in range(20, 120)]
    assert got["b"] == []


@pytest.mark.parametrize("partitions", [1, 7, 100])
def test_rank_in_groups_matches_row_number(spark, partitions):
    import random
    rnd = random.Random(7)
    rows = [(rnd.choice("abc") if i % 3 else "hot", rnd.randint(-5, 5) * (1 << 40), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, seq long, id long")
    got = {(r.g, r.id): (r.n, r.s) for r in rank_in_groups(
        df, "g", ["seq", "id"], sums={"s": F.col("id") % 2}, partitions=partitions).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        run = 0
        for n, r in enumerate(ordered, 1):
            run += r[2] % 2
            want[(g, r[2])] = (n, run)
    assert got == want


def test_a_far_off_value_leaves_a_large_group_in_many_ranges(spark):
    rows = spark.range(20_000).selectExpr("'hot' as g", "if(id = 0, 1L << 60, id) as seq")
    ranges = _ranged(rows, ["g", "seq"], 8).groupBy("_b").count().collect()
    assert len(ranges) == 8 and max(r["count"] for r in ranges) < 5_000


def test_top_k_per_group(spark):
    rows = [("g", i % 50, i) for i in range(300)] + [("h", 1, 1)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    got = sorted((r.g, r.id) for r in top_k_per_group(df, "g", [F.col("v").desc(), F.col("id").desc()], 5,
                                                      salt_col="id").collect())
    want = sorted([("g", i) for i in sorted((i for i in range(300)),
                                            key=lambda i: (-(i % 50), -i))[:5]] + [("h", 1)])
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_harvest_status_is_the_join_of_its_parts_and_exports_faithfully(spark, data_root, folder):
    import json
    from harvestkit.plans import runs as plans
    medium = os.path.join(data_root, folder)
    life = {r.harvest_key: r.lifecycle for r in plans.derive_lifecycle(spark, medium).collect()}
    reported = {r.harvest_key: r.num_reported for r in plans.count_reported(spark, medium).collect()}
    rec = {r.harvest_key: (r.num_succeeded, r.num_failed) for r in plans.reconcile_harvest(spark, medium).collect()}
    msgs = {r.harvest_key: list(r.messages) for r in plans.recent_messages(spark, medium).collect()}
    status = {r.harvest_key: r for r in plans.harvest_status(spark, medium).collect()}
    keys = set(life) & set(reported) & set(rec) & set(msgs)
    assert set(status) == keys
    for k in keys:
        s = status[k]
        assert (s.lifecycle, s.num_reported, (s.num_succeeded, s.num_failed), list(s.messages)) == \
            (life[k], reported[k], rec[k], msgs[k])
    codes = {"NEW": 0, "RUNNING": 1, "ABORTED": 2, "SUCCEEDED": 3, "FAILED": 4}
    exported = {r.harvest_key: r for r in plans.export_harvest_status(spark, medium).collect()}
    assert set(exported) == keys
    for k, e in exported.items():
        s = status[k]
        doc = {"status": codes[s.lifecycle], "num_items": s.num_reported, "num_succeeded": s.num_succeeded,
               "num_failed": s.num_failed, "messages": list(s.messages)}
        assert (e.status, e.num_items, e.num_succeeded, e.num_failed) == \
            (doc["status"], doc["num_items"], doc["num_succeeded"], doc["num_failed"])
        assert json.loads(e.json) == doc


def _reported_brute_force(root):
    """Advertised count per registered run, computed row by row from the landed tables."""
    import json
    import re
    import xml.etree.ElementTree as ET
    import duckdb

    con = duckdb.connect()

    def rows(table):
        return [dict(zip([d[0] for d in cur.description], r))
                for cur in [con.execute(f"SELECT * FROM '{root}/{table}.parquet'")] for r in cur.fetchall()]

    def param(uri, name):
        m = re.search(r"[?&]" + name + r"=([^&#]*)", uri)
        return None if m is None else m.group(1)

    def as_int(text):
        text = (text or "").strip()
        return int(text) if re.fullmatch(r"[+-]?\d+", text) else None

    def newest(cands, id_col):
        return max(cands, key=lambda r: (r["fetched_at"], r[id_col])) if cands else None

    latest = {}
    for r in rows("harvest_runs"):
        k = r["harvest_key"]
        if k not in latest or (r["requested_at"], r["max_entities"], r["threads"]) > \
                (latest[k]["requested_at"], latest[k]["max_entities"], latest[k]["threads"]):
            latest[k] = r

    def first_page_count(table, name, first, key):
        page = newest([r for r in rows(table) if r["harvest_key"] == key
                       and as_int(param(r["uri"], name)) == first], "page_id")
        if page is None or page["status"] != 200:
            return -1
        try:
            doc = json.loads(page["body"])
        except (TypeError, ValueError):
            return -1
        if not isinstance(doc, dict):
            return -1
        n = doc.get("numResults")
        n = n if isinstance(n, int) and not isinstance(n, bool) else as_int(n if isinstance(n, str) else None)
        return -1 if n is None else n

    def datasets(key):
        idx = newest([r for r in rows("dataset_docs") if r["harvest_key"] == key and r["status"] == 200
                      and re.match(r"^[^?#]*/datasets([?#].*)?$", r["uri"])], "response_id")
        try:
            doc = json.loads(idx["body"]) if idx else None
        except (TypeError, ValueError):
            doc = None
        return len(doc) if isinstance(doc, list) else -1

    def newspapers(key):
        ms = [r for r in rows("newspaper_manifests") if r["harvest_key"] == key]
        if not ms or any(r["status"] != 200 or not re.search(r"</xml>\s*\Z", r["body"]) for r in ms):
            return -1
        return sum(len(re.findall(r"(?s)<link(?:\s[^>]*)?>(.*?)</link>", r["body"])) for r in ms)

    def repository(key):
        total = 0
        for verb, item in (("ListRecords", "record"), ("ListSets", "set")):
            start = newest([r for r in rows("oai_pages") if r["harvest_key"] == key and r["verb"] == verb
                            and param(r["uri"], "resumptionToken") is None], "page_id")
            if start is None or start["status"] != 200:
                return -1
            try:
                doc = ET.fromstring(start["body"])
            except (ET.ParseError, TypeError):
                return -1
            err = doc.find("{*}error")
            if err is not None:
                if err.get("code") != "noRecordsMatch":
                    return -1
                continue
            tok = doc.find(f"{{*}}{verb}/{{*}}resumptionToken")
            size = as_int(tok.get("completeListSize")) if tok is not None else None
            total += size if size is not None else len(doc.findall(f"{{*}}{verb}/{{*}}{item}"))
        return total

    count = {"books": lambda k: first_page_count("book_pages", "page", 1, k),
             "library": lambda k: first_page_count("library_pages", "start", 0, k),
             "datasets": datasets, "newspapers": newspapers, "repository": repository}
    return {k: (r["service_key"], count[r["service_key"]](k) if r["service_key"] in count else -1)
            for k, r in latest.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_count_reported_matches_brute_force(spark, data_root, folder):
    from harvestkit.plans import runs as plans
    root = os.path.join(data_root, folder)
    got = {r.harvest_key: (r.service_key, r.num_reported) for r in plans.count_reported(spark, root).collect()}
    assert got == _reported_brute_force(root)
