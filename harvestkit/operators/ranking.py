"""Ranking and running totals within groups that may be very large.

One run can hold a large share of all attempts, so a window partitioned by
run alone would put that run in a single task. Instead rows are range
partitioned by group and order, which Spark balances by row count whatever the
values are. Rows are counted per (group, range), and each row's rank is its
range's offset plus its rank inside the range. Only the small table of counts
is windowed by group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestkit.session import materialize_table


def _ranged(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    """``df`` with ``_b``, the number of each row's range of ``keys``.

    Written once, so that every later read sees the same ranges.
    """
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return materialize_table(ranged.withColumn("_b", F.spark_partition_id()), "ranged")


def rank_in_groups(df: DataFrame, group: str, order: list[str], sums: dict[str, F.Column] | None = None,
                   out: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based rank of each row in ``group`` by ``order`` (ascending).

    ``partitions`` is the number of ranges, by default Spark's number of shuffle partitions.
    ``sums`` maps new column names to 0/1 (or numeric) expressions whose
    running total up to and including the row is added as well.
    """
    sums = sums or {}
    tagged = _ranged(df.select("*", *[e.cast("long").alias(f"_v_{name}") for name, e in sums.items()]),
                     [group, *order], partitions)
    per_bucket = tagged.groupBy(group, "_b").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in sums])
    before = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        group, "_b",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_o_{name}")
          for name in sums])
    inside = Window.partitionBy(group, "_b").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    ranked = (tagged.join(offsets, [group, "_b"], "left")
              .withColumn(out, F.col("_off") + F.row_number().over(inside)))
    for name in sums:
        ranked = ranked.withColumn(name, F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(running))
    drop = ["_b", "_off"] + [f"_v_{n}" for n in sums] + [f"_o_{n}" for n in sums]
    return ranked.drop(*drop)


def top_k_per_group(df: DataFrame, group: str, order: list[F.Column], k: int,
                    salts: int = 16, salt_col: str | None = None) -> DataFrame:
    """Rows among the first ``k`` of each group by ``order``, found in two phases.

    Phase one keeps the first ``k`` per (group, salt), so a hot group is split
    over ``salts`` tasks; phase two ranks the at most ``salts * k`` survivors
    per group. Adds ``rank``.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col) if salt_col else F.struct(*df.columns)), F.lit(salts))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    w2 = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn("_salt", salt)
            .withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
            .withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
            .drop("_salt", "_r1"))


def keep_first(table: DataFrame, group: str, order: list[str], caps: DataFrame) -> DataFrame:
    """Rows of ``table`` among the first ``cap`` of their group by ``order``.

    ``caps`` has ``group, cap`` (groups without a row keep everything). The
    ranking reads only the key columns and yields, per capped group, the key
    of its ``cap``-th row (one small row per group); the table is then
    filtered against it, so wide rows are never shuffled for the cap.
    ``order`` must make rows unique within a group; ``table`` is read twice,
    so it should be a written table.
    """
    ranks = rank_in_groups(table.select(group, *order), group, order)
    edge = (ranks.join(caps.where(F.col("cap").isNotNull()).select(group, "cap"), group)
            .where(F.col("n") == F.col("cap"))
            .select(group, F.struct(*order).alias("_edge")))
    return (table.join(edge, group, "left")
            .where(F.col("_edge").isNull() | (F.struct(*order) <= F.col("_edge")))
            .drop("_edge"))
