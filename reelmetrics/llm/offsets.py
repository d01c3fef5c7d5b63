"""Positions within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 50_000


def with_offset(df: DataFrame, group: str, weight: Column, id_column: str, seed: int = 0) -> DataFrame:
    """Add ``offset``: the sum of ``weight`` over the rows that precede a row in its group.

    Rows stand in a fixed random order that ``seed`` and the id decide; ids should be unique.
    Groups are cut by that order into chunks of about ``CHUNK_ROWS`` rows, which are summed and
    numbered apart. A null group is a group like the others.
    """
    chunks = max(1, -(-df.count() // CHUNK_ROWS))
    order = F.xxhash64(F.lit(seed), id_column)
    rows = df.withColumn("weight_", weight.cast("long")).withColumn("order_", order).withColumn("chunk_", F.pmod(F.shiftright("order_", 20), F.lit(chunks)))
    sums = rows.groupBy(F.col(group).alias("group_"), F.col("chunk_").alias("part_")).agg(F.sum("weight_").alias("sum_"))
    starts = sums.withColumn("start_", F.coalesce(F.sum("sum_").over(
        Window.partitionBy("group_").orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inside = F.sum("weight_").over(Window.partitionBy(group, "chunk_").orderBy("order_", id_column).rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inside_", F.coalesce(inside, F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("group_")) & (F.col("chunk_") == F.col("part_")))
            .withColumn("offset", F.col("start_") + F.col("inside_"))
            .drop("weight_", "order_", "chunk_", "group_", "part_", "sum_", "start_", "inside_"))
