"""Small samples of ratings that stand for all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.ranking import spread_rows, top_k_per_group
from reelmetrics.plans.inputs import rating_rows, viewer_rows

SEGMENT = ["age_band", "gender", "occupation"]


def weighted_rating_sample(ratings: DataFrame, viewers: DataFrame, size: int = 100, seed: int = 1) -> DataFrame:
    """At most ``size`` ratings of every (age band, gender, occupation), each with the number of ratings it stands for.

    A segment's sample are the ratings with the smallest hashes of ``seed`` and ``seq``. Tasks keep their ``size`` smallest, so a
    segment of any size is cut down before it is shuffled, and rows in another order give the same sample. The
    weights of a segment add up to its ratings. Ratings without stars, or of unknown viewers, drop; a viewer
    registered with several attributes is in each of those segments.
    """
    segments = viewer_rows(viewers).select("user_id", *SEGMENT).distinct()
    rows = rating_rows(ratings).select("seq", "user_id", "item_id", "rating")
    sizes = (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(segments, "user_id")
             .groupBy(*SEGMENT).agg(F.sum("n").alias("n")))
    placed = spread_rows(rows.join(segments, "user_id"), ratings.count(), ["seq"])
    drawn = top_k_per_group(placed.withColumn("_draw", F.xxhash64(F.lit(seed), "seq")), SEGMENT, [F.asc("_draw"), F.asc("seq")], size)
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}")) for c in SEGMENT]
    return drawn.alias("d").join(sizes.alias("s"), same).select(
        "seq", "user_id", "item_id", "rating", *(f"d.{c}" for c in SEGMENT), (F.col("n") / F.least("n", F.lit(size))).alias("weight"))
