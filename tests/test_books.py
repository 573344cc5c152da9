import json

from pyspark.sql import functions as F
from harvestkit.sources.json_listings import scan_book_pages

PAGE_COLS = "page_id long, harvest_key string, uri string, status int, content_type string, body string, fetched_at timestamp"


def _page(spark, rows):
    return spark.createDataFrame(rows, PAGE_COLS)


def _body(results, num=3):
    return json.dumps({"numResults": num, "windowSize": 2, "results": results})


def test_scan_orders_pages_and_stops_at_empty_page(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 1, 2)
    u = "https://b.example/books?page={}&harvest=true"
    rows = [
        (1, "r1", u.format(1), 200, "application/json", _body([{"id": 1}, {"id": 2, "x": [1, 2]}]), t0),
        (2, "r1", u.format(2), 200, "application/json", _body([{"id": "3"}]), t0),
        (3, "r1", u.format(2), 200, "application/json", _body([{"id": 4}]), later),   # newer copy wins
        (4, "r1", u.format(3), 200, "application/json", _body([]), t0),                # ends the run
        (5, "r1", u.format(4), 200, "application/json", _body([{"id": 9}]), t0),       # ignored
        (6, "r1", u.format(5), 503, "text/html", "<html>busy</html>", t0),
        (7, "r1", u.format(6), 200, "application/json", '{"numResults": 3, "results": [{"id": 1', t0),
    ]
    recs, rejects = scan_book_pages(_page(spark, rows))
    got = sorted((r.page_no, r.position, r.seq, r.record_id, r.record) for r in recs.collect())
    assert got == [
        (1, 0, 1 << 32, 1, '{"id":1}'),
        (1, 1, (1 << 32) + 1, 2, '{"id":2,"x":[1,2]}'),
        (2, 0, 2 << 32, 4, '{"id":4}'),
    ]
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["bad json", "http 503"]


def test_surrogate_escapes_become_raw_characters(spark):
    from harvestkit.functions.text import decode_surrogate_escapes
    rows = [('{"a":"\\uD83D\\uDCDA x \\ud83d\\ude00"}', '{"a":"\U0001F4DA x \U0001F600"}'),
            # an escaped backslash followed by the text uD83D stays as it is
            ('{"a":"\\\\uD83D\\\\uDCDA"}', '{"a":"\\\\uD83D\\\\uDCDA"}'),
            ('{"a":"Naïve 数"}', '{"a":"Naïve 数"}'),
            (None, None)]
    df = spark.createDataFrame(rows, "r string, want string")
    got = df.select(decode_surrogate_escapes(F.col("r")).alias("d"), "want").collect()
    assert [r.d for r in got] == [r.want for r in got]


def test_cap_keeps_first_records_by_seq_like_brute_force(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    u = "https://b.example/books?page={}&harvest=true"
    sizes = {"mid": [3, 4, 2], "edge": [3, 4, 2], "over": [3, 4], "free": [2, 2], "ended": [2, 0, 5]}
    caps = {"mid": 5, "edge": 7, "over": 50, "free": None, "ended": 3}
    rows, pid = [], 0
    for run, counts in sizes.items():
        for page_no, n in enumerate(counts, 1):
            pid += 1
            recs = [{"id": pid * 100 + i} for i in range(n)]
            rows.append((pid, run, u.format(page_no), 200, "application/json", _body(recs), t0))
    caps_df = spark.createDataFrame([(k, v) for k, v in caps.items()], "harvest_key string, cap long")
    got, _ = scan_book_pages(_page(spark, rows), caps=caps_df)
    got = sorted((r.harvest_key, r.seq) for r in got.collect())
    want = []
    for run, counts in sizes.items():
        seqs = []
        for page_no, n in enumerate(counts, 1):
            if n == 0:
                break
            seqs += [(page_no << 32) + i for i in range(n)]
        cap = caps[run]
        want += [(run, s) for s in (seqs if cap is None else seqs[:cap])]
    assert got == sorted(want)
