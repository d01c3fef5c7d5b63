"""Approximate statistics that stay cheap on the full ratings table.

* distinct raters per film: HyperLogLog sketches (``hll_sketch_agg``);
* quantiles of activity per rater: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter films: row counts per film against the table's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_raters_by_film(ratings: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct raters per film, with a relative standard error below 1%.

    A sketch lists the raters it has seen until they are many, so that those of
    the many films with few ratings stay small.
    """
    return ratings.groupBy("item_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_size)), F.lit(0)).cast("long").alias("distinct_raters"))


def user_activity_quantiles(ratings: DataFrame, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of rating rows per rater (rank error at most 1/accuracy of raters)."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    values = per_user.agg(F.percentile_approx("n", list(percentiles), accuracy).alias("q"))
    return values.select(F.posexplode("q").alias("i", "ratings_per_user")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("i") + 1).alias("percentile"),
        F.col("ratings_per_user").cast("long").alias("ratings_per_user"))


def approx_heavy_hitter_films(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Films holding at least ``share`` of all rating rows, with their row counts.

    Counts are combined before the shuffle, so a task sends one row per film, and they are exact.
    """
    least = share * ratings.count()
    return (ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
            .where(F.col("estimated_rows") >= F.lit(least)))
