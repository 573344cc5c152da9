"""Read landed harvest tables with their fixed schemas.

Reading with an explicit schema keeps the scan free of schema inference and
lets Catalyst prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from harvestkit.schemas import TABLES

#: Spark setting: number of partitions over which tables with response bodies are spread after reading.
#: Worth a shuffle only where they were landed in few, large row groups, each of which one task would parse.
PARTITIONS = "spark.harvestkit.read.partitions"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    Tables holding response bodies are spread over as many partitions as
    :data:`PARTITIONS` asks for; without the setting they stay as scanned.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    df = reader.parquet(table_path(root, name))
    partitions = spark.conf.get(PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and "body" in df.columns else df
