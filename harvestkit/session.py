"""Session helpers: where to write lineage-cutting checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent a private temporary folder is used, but only
    on a local master; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="harvestkit-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back with a cut lineage.

    Used where an expensive step (a Python parse) feeds two branches, so it
    runs once, and so a lost executor does not replay it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Used where a parsed intermediate feeds several branches of one job: the
    parse runs once, a lost executor does not replay it, and each branch
    reads only the columns it needs (column pruning and filter pushdown,
    which an RDD checkpoint does not give). Each call writes a new folder.
    """
    import uuid

    spark = df.sparkSession
    path = checkpoint_dir(spark).rstrip("/") + f"/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``harvestkit`` importable on Python workers (once per application).

    Steps that run Python in tasks (Arrow-batched maps, grouped maps, pandas
    UDFs) call this; it zips the package and adds it with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="harvestkit-pyfiles-")
    zpath = os.path.join(out_dir, "harvestkit.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
