"""Delivery and live fetching with plain functions in place of a network."""

from harvestkit.operators.profiles import snapshot_diff
from harvestkit.operators.sinks import deliver_entities


def test_delivery_outcomes(spark):
    def send(uri, body, timeout):
        if body == "raise":
            raise OSError("no route")
        return int(body), uri

    # made up: each document is the status that the sink answers with
    docs = [("a", "open", "204"), ("b", "open", "500"), ("c", "open", "raise")]
    docs += [(f"{k}{i}", k, k) for k in ("480", "481") for i in range(3)]
    sent = deliver_entities(spark.createDataFrame(docs, "id string, harvest_key string, json string"),
                            "https://sink.example/", 1, send).collect()
    got = {r.id: r for r in sent}
    assert len(sent) == len(docs) and got["a"].response_body == "https://sink.example/api/v1/items/a"
    assert [got[i].outcome for i in "abc"] == ["succeeded", "sink_error", "sink_error"]
    assert got["c"].error == "OSError: no route" and not got["b"].closes_run
    for run in ("480", "481"):
        assert sorted(r.outcome for r in sent if r.harvest_key == run) == ["sink_error", "skipped", "skipped"]
        assert [r.http_status for r in sent if r.closes_run and r.harvest_key == run] == [int(run)]


def test_snapshot_diff(spark, small):
    after = spark.read.parquet(f"{small}/catalog.parquet").limit(20).cache()
    ids = sorted(r.sink_id for r in after.select("sink_id").collect())
    before = after.where(after.sink_id != ids[0]).selectExpr(
        "* except (media_type, elements)", f"if(sink_id = '{ids[1]}', 'x/y', media_type) as media_type", "reverse(elements) as elements")
    total = lambda d: tuple(d.groupBy().sum("added", "replaced", "untouched", "removed").first())
    assert total(snapshot_diff(before, after)) == (1, 1, 18, 0)
    assert total(snapshot_diff(after, before)) == (0, 1, 18, 1)
