"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` names the stages in order. Each function takes a session, the
documents that the stage before it kept and the folder of the tables, and
returns a DataFrame; all but the last return documents with their columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from harvestkit.llm import near_copies, packing, quality, repeats, toxicity
from harvestkit.session import checkpoint_dir

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("quality", quality.keep_good),
    ("near_copies", near_copies.keep_one_of_each),
    ("repeats", repeats.drop_repeats),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again by the next."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
