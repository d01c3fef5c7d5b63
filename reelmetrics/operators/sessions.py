"""Gap-based sessions per key, without putting a whole key's history in one task.

A plain ``lag`` over ``Window.partitionBy(key).orderBy(ts)`` sorts every row of
a key in one task; a single very active rater would then own one enormous
task. Here the timeline of each key is cut into fixed time buckets:

1. rows collapse to distinct (key, ts) with their multiplicity;
2. inside each (key, bucket) a window finds the local session breaks;
3. a small per-(key, bucket) summary (first ts, last ts, local breaks) decides
   whether each bucket's first timestamp continues the previous bucket's
   session, and numbers the sessions with a running sum over buckets;
4. rows get their session number from their bucket's offset plus their local
   running count, and sessions are aggregated with a partial (map-side) sum.

The only per-key sequence that is ever sorted whole is the bucket summary,
which has one row per non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int,
                 bucket_seconds: int = 3600) -> DataFrame:
    """One row per (key, session_no) with session_start, session_end and rows."""
    return (session_numbers(df, key, ts, gap_seconds, bucket_seconds).groupBy(key, "session_no")
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.sum("_n").cast("long").alias("rating_rows")))


def session_numbers(df: DataFrame, key: str, ts: str, gap_seconds: int,
                    bucket_seconds: int = 3600) -> DataFrame:
    """One row per (key, ts) with its session_no and its number of rows, ``_n``.

    A session starts at a key's first timestamp and wherever the next
    timestamp exceeds the previous one by more than ``gap_seconds``; equal
    timestamps share a session. ``bucket_seconds`` only sets how the work is
    split and does not change the result.
    """
    if bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be positive")
    points = (df.where(F.col(ts).isNotNull())
              .groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_seconds))))

    local = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(local)
    # Breaks inside a bucket; a bucket's first point is decided from the summary.
    points = points.withColumn(
        "_local_break",
        F.when(prev.isNull(), F.lit(0))
         .when(F.col(ts) - prev > gap_seconds, F.lit(1)).otherwise(F.lit(0)))
    points = points.withColumn(
        "_local_breaks_so_far",
        F.sum("_local_break").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary = points.groupBy(key, "_bucket").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        F.sum("_local_break").alias("_local_breaks"))
    across = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(across)
    summary = summary.withColumn(
        "_first_break",
        F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_seconds), F.lit(1)).otherwise(F.lit(0)))
    summary = summary.withColumn(
        "_breaks_through_bucket",
        F.sum(F.col("_first_break") + F.col("_local_breaks"))
         .over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = summary.select(
        key, "_bucket",
        (F.col("_breaks_through_bucket") - F.col("_local_breaks")).alias("_offset"))

    session_no = (F.col("_offset") + F.col("_local_breaks_so_far")).cast("int")
    return points.join(summary, [key, "_bucket"]).select(key, ts, "_n", session_no.alias("session_no"))


def change_versions(df: DataFrame, key: str, order: list[str], attrs: list[str], bucket: Column) -> DataFrame:
    """Number runs of equal ``attrs`` per key in ``order``: version 1, 2, ... for each change.

    A row starts a new version when it is a key's first row or its ``attrs``
    differ from the previous row's. As in ``gap_sessions``, rows are handled
    within (key, bucket) slices, with ``bucket`` a column non-decreasing in
    ``order`` (for example the day of the first order column), and a
    per-bucket summary stitches the slices together; the result does not
    depend on the bucketing. Adds ``version`` to every row.
    """
    values = F.struct(*[F.col(a) for a in attrs])
    staged = df.withColumn("_bucket", bucket).withColumn("_values", values)
    local = Window.partitionBy(key, "_bucket").orderBy(*order)
    prev = F.lag("_values").over(local)
    staged = staged.withColumn("_change", F.when(prev.isNotNull() & (prev != F.col("_values")), 1).otherwise(0))
    staged = staged.withColumn("_changes_so_far", F.sum("_change").over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ordered = F.struct(*[F.col(c) for c in order], F.col("_values").alias("v"))
    summary = staged.groupBy(key, "_bucket").agg(
        F.min(ordered)["v"].alias("_first"), F.max(ordered)["v"].alias("_last"),
        F.sum("_change").alias("_changes"))
    across = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(across)
    summary = summary.withColumn(
        "_opens", F.when(prev_last.isNull() | (prev_last != F.col("_first")), 1).otherwise(0))
    summary = summary.withColumn("_through", F.sum(F.col("_opens") + F.col("_changes")).over(
        across.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    offsets = summary.select(key, "_bucket", (F.col("_through") - F.col("_changes")).alias("_offset"))
    return (staged.join(offsets, [key, "_bucket"])
            .withColumn("version", (F.col("_offset") + F.col("_changes_so_far")).cast("int"))
            .drop("_bucket", "_values", "_change", "_changes_so_far", "_offset"))
