"""Exact nearest-rank percentiles that stay parallel on skewed groups.

The p-th percentile of n values is the smallest value v with at least ceil(p * n)
values <= v (ranks use exact integer arithmetic, never floating point).

Equal values of a group are counted first, with map-side partial aggregation. The counts are
range-partitioned by group and value, so a group with very many values spreads over many
partitions. A value's rank is the number of the group's values in earlier partitions plus its
running count inside its own. Groups of every size take this one path.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.session import work_root


def _fraction(p) -> Fraction:
    return p if isinstance(p, Fraction) else Fraction(str(p)).limit_denominator(1_000_000)


def exact_percentiles(df: DataFrame, groups: list[str], value: str,
                      percentiles: dict[str, float | Fraction], count_col: str | None = None) -> DataFrame:
    """One row per group: the group's count (as ``count_col`` when given) and each named percentile.

    ``df`` holds one row per value occurrence of an integral column; NULL values and groups are ignored.
    """
    work_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("long").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    # both uses below must see the same partitions, whose bounds are sampled
    ranged = counts.repartitionByRange(n, *groups, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(*groups)
    parts = (ranged.groupBy(*groups, "_part").agg(F.sum("_c").alias("_size"))
             .withColumn("_n", F.sum("_size").over(whole))
             .withColumn("_before", F.sum("_size").over(whole.orderBy("_part")) - F.col("_size")))
    running = Window.partitionBy(*groups, "_part").orderBy("_v")
    ranked = (ranged.withColumn("_running", F.sum("_c").over(running)).join(parts, [*groups, "_part"])
              .withColumn("_rank", F.col("_before") + F.col("_running")))
    found = []
    for name, p in percentiles.items():
        p = _fraction(p)
        rank = F.expr(f"greatest((_n * {p.numerator} + {p.denominator - 1}) div {p.denominator}, 1)")
        found.append(F.min(F.when(F.col("_rank") >= rank, F.col("_v"))).alias(name))
    count = [F.first("_n").alias(count_col)] if count_col else []
    return ranked.groupBy(*groups).agg(*count, *found)
