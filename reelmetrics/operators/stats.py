"""Rating statistics: sum, count and mean per key.

The aggregation is algebraic (sum and count), so Spark combines it map-side
before the shuffle: a key holding a large share of all rows (one blockbuster
film, one very active rater) still sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.ranking import ROWS_PER_TASK, spread_rows


def mean(sum_col: Column, count_col: Column) -> Column:
    """sum / count as a double, computed once from the exact integer totals."""
    return sum_col.cast("double") / count_col.cast("double")


def rating_stats(rows: DataFrame, keys: Sequence[str], rating: str = "rating") -> DataFrame:
    """rating_sum, rating_count and avg_rating per key.

    The mean is over rating rows. Sums stay integers so that later roll-ups
    (per title, per genre) add exact totals and divide once.
    """
    return (rows.groupBy(*keys)
            .agg(F.sum(rating).cast("long").alias("rating_sum"),
                 F.count(F.lit(1)).alias("rating_count"))
            .withColumn("avg_rating", mean(F.col("rating_sum"), F.col("rating_count"))))


def roll_up_stats(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add partial sums and counts up to coarser keys and recompute the mean."""
    return (stats.groupBy(*keys)
            .agg(F.sum("rating_sum").cast("long").alias("rating_sum"),
                 F.sum("rating_count").cast("long").alias("rating_count"))
            .withColumn("avg_rating", mean(F.col("rating_sum"), F.col("rating_count"))))


def roll_up_many(stats: DataFrame, within: Sequence[str], keys: Sequence[str], rows: int) -> DataFrame:
    """``roll_up_stats`` to ``keys`` that may be nearly as many as the ``rows`` ratings behind ``stats``.

    A plain roll-up deals the keys to a fixed number of tasks, which grow with the table; here their number grows
    instead. Totals are first added up by ``within``, the finer keys that ``stats`` is dealt by, so that few rows move.
    """
    if rows <= ROWS_PER_TASK:
        return roll_up_stats(stats, keys)
    partial = roll_up_stats(stats, within).drop("avg_rating")
    return roll_up_stats(spread_rows(partial, rows, keys), keys)


def population_stddev(n: Column, total: Column, squares: Column) -> Column:
    """Population standard deviation from exact count, sum and sum of squares.

    The numerator n*q - s*s is formed in 38-digit decimals so it is exact;
    films with the same rating multiset always get the same bits, whatever
    the partitioning, which keeps tie-breaks stable.
    """
    n_d = n.cast("decimal(38,0)")
    numerator = n_d * squares.cast("decimal(38,0)") - total.cast("decimal(38,0)") * total.cast("decimal(38,0)")
    variance = numerator.cast("double") / (n_d * n_d).cast("double")
    return F.sqrt(F.greatest(variance, F.lit(0.0)))
