"""What jobs leave behind in a folder: snapshots, rejects, events, status and reports."""

import os

import pytest
from pyspark.sql import functions as F
from harvestkit.plans import catalog, runs
from harvestkit.sources.landed import read_table


@pytest.mark.parametrize("service", ["books", "library", "datasets", "repository", "newspapers"])
def test_harvests_write_all_they_found(spark, small, tmp_path, service):
    harvest = getattr(catalog, f"harvest_{service}")
    got, out = harvest(spark, small, str(tmp_path)), {}
    for name in os.listdir(tmp_path):
        out[name.partition("-")[0]] = spark.read.parquet(f"{tmp_path}/{name}")
    old = read_table(spark, small, "catalog").select("sink_id")
    assert out["catalog"].count() == old.union(got.select("sink_id")).distinct().count()
    own = runs.latest_run_settings(spark, small).where(F.col("service_key") == service)
    assert out["status"].count() == own.count()
    assert out["errors"].count() == runs.export_error_report(spark, small).join(own, "harvest_key", "left_semi").count()
    assert out["rejects"].columns == ["harvest_key", "source", "uri", "record", "reason"]
    assert out["rejects"].where("reason is null").count() == 0
    assert ("events" in out) == (service == "newspapers")


def test_shortfall_uses_the_reported_count(spark, data_root, tmp_path):
    """Also if the first page of a repository run was fetched again later and failed."""
    root = os.path.join(data_root, "sf0.001")
    for name in ("harvest_runs", "book_pages", "library_pages", "dataset_docs", "newspaper_manifests"):
        os.symlink(f"{root}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    pages = read_table(spark, root, "oai_pages")
    failed = pages.where("not contains(uri, 'resumptionToken')").withColumn("page_id", F.col("page_id") + 1_000_000).withColumn(
        "status", F.lit(503)).withColumn("body", F.lit(None).cast("string")).withColumn("fetched_at", F.expr("fetched_at + interval 1 year"))
    pages.union(failed).write.parquet(f"{tmp_path}/oai_pages.parquet")
    reported = {r.harvest_key: r.num_reported for r in runs.count_reported(spark, str(tmp_path)).collect()}
    assert {r.harvest_key: r.reported for r in runs.listing_shortfall(spark, str(tmp_path)).collect()} == reported
