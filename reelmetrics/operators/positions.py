"""Row positions (1, 2, 3, ...) in a sort order, computed without a single-task window.

``row_number()`` over an un-partitioned window sorts the whole table in one
task. ``dense_positions`` instead cuts the first sort column at approximate
quantiles (computed once, so every task and every retry sees the same
boundaries), numbers rows inside each bucket with a window partitioned by the
bucket, and adds the row counts of all earlier buckets. Only one row per
bucket travels to the offsets table, which is broadcast: its size is the
bucket count, fixed by the caller.

``group_positions`` numbers rows within each group the same way at the group
level: rows are cut into buckets of the integer order key, numbered inside
(group, bucket), and offset by the counts of the group's earlier buckets. A
group holding a large share of all rows is then spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def quantile_buckets(df: DataFrame, col: str, buckets: int, out_col: str = "_bucket") -> DataFrame:
    """Add ``out_col`` = 0..buckets-1, non-decreasing in ``col`` (numeric or timestamp, never null).

    Boundaries are approximate quantiles, so buckets hold similar row counts;
    they are computed once on the driver (at most ``buckets - 1`` numbers) and
    applied as literals, which keeps the assignment identical across retries.
    """
    key = F.col(col).cast("double")
    keyed = df.withColumn("_bucket_key", key)
    if buckets <= 1:
        return keyed.drop("_bucket_key").withColumn(out_col, F.lit(0))
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = keyed.approxQuantile("_bucket_key", probabilities, 1.0 / (4 * buckets))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        return keyed.drop("_bucket_key").withColumn(out_col, F.lit(0))
    bucketed = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket_id",
                          handleInvalid="keep").transform(keyed)
    return bucketed.withColumn(out_col, F.col("_bucket_id").cast("int")).drop("_bucket_key", "_bucket_id")


MAX_BUCKETS = 100_000


def dense_positions(df: DataFrame, order: Sequence[str], num_partitions: int | None = None,
                    pos_col: str = "pos", total_col: str | None = None,
                    rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Add ``pos`` = 1..N in ascending ``order`` (and optionally the row total N).

    The first order column must be numeric or a timestamp and never null.
    ``order`` should identify rows uniquely (for example a line sequence
    number); otherwise tied rows get consecutive positions in no fixed order.
    The bucket count grows with the data (about ``rows_per_bucket`` rows per
    bucket, at least the shuffle partition count, at most 100,000), so the
    broadcast offsets table has at most 100,000 rows. The input is read three
    times (count, quantiles, numbering); checkpoint it first if it is costly.
    """
    n_rows = df.count()
    n = max(_partition_count(df, num_partitions), -(-n_rows // rows_per_bucket))
    bucketed = quantile_buckets(df, order[0], min(n, MAX_BUCKETS), "_bucket")
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = bucketed.withColumn("_idx", local)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: a window over it is small.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy()))
               .select("_bucket", "_offset", "_total"))
    positioned = numbered.join(F.broadcast(offsets), "_bucket")
    extra = [(F.col("_offset") + F.col("_idx")).cast("long").alias(pos_col)]
    if total_col:
        extra.append(F.col("_total").cast("long").alias(total_col))
    return positioned.select(*df.columns, *extra)


def group_positions(df: DataFrame, group: Sequence[str], order: str, bucket_width: int = 1 << 20,
                    pos_col: str = "pos") -> DataFrame:
    """Add ``pos`` = 1, 2, ... within each group in ascending ``order``.

    ``order`` must be an integer column unique within each group. Rows are
    numbered inside buckets of ``bucket_width`` consecutive order values, so
    no task sorts more than ``bucket_width`` rows of one group; the result
    does not depend on the bucket width.
    """
    return bucketed_positions(df, group, [order], F.floor(F.col(order) / F.lit(bucket_width)), pos_col)


def bucketed_positions(df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column,
                       pos_col: str = "pos", total_col: str | None = None) -> DataFrame:
    """Add ``pos`` = 1, 2, ... within each group in ``order``, and optionally the group's row total.

    ``bucket`` must not decrease in ``order``. Rows are numbered inside (group,
    bucket), so no task sorts more than one bucket of a group. Group columns
    must not be null.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    local = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    numbered = with_bucket.withColumn("_local", local)
    counts = with_bucket.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(whole).alias("_total"))
    joined = numbered.join(offsets, [*group, "_bucket"])
    extra = [(F.col("_offset") + F.col("_local")).cast("long").alias(pos_col)]
    if total_col:
        extra.append(F.col("_total").cast("long").alias(total_col))
    return joined.select(*df.columns, *extra)


def line_positions(df: DataFrame, files: Sequence[str], line: str, pos_col: str = "pos",
                   lines_per_block: int = 1 << 20) -> DataFrame:
    """Add ``pos`` = 1..N over all lines, ordered by the ``files`` columns and then by ``line``.

    ``files`` names the columns that identify a file, most significant first;
    ``line`` is an integer unique within a file. Lines are counted per block
    of ``lines_per_block`` line numbers. The counts are added up over the values
    of the first column (one row per delivery or file), then over the blocks
    inside each value, so one large delivery still spreads over many tasks.
    """
    first, *more = files
    blocks = [*files, "_block"]
    with_block = df.withColumn("_block", F.floor(F.col(line) / F.lit(lines_per_block)))
    counts = with_block.groupBy(*blocks).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.unboundedPreceding, -1)
    earlier = (counts.groupBy(first).agg(F.sum("_n").alias("_all"))
               .select(first, F.coalesce(F.sum("_all").over(Window.orderBy(first).rowsBetween(*before)), F.lit(0))
                       .alias("_earlier")))
    within = Window.partitionBy(first).orderBy(*more, "_block").rowsBetween(*before)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(earlier, first)
               .select(*blocks, (F.col("_earlier") + F.col("_offset")).alias("_offset")))
    local = F.row_number().over(Window.partitionBy(*blocks).orderBy(line))
    return (with_block.withColumn("_local", local).join(offsets, blocks)
            .select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(pos_col)))


def order_statistics(df: DataFrame, key: str, ranks: Sequence[int], buckets: int = 1024,
                     collect_below: int = 10000) -> dict[int, int]:
    """Exact values of ``key`` at the given 1-based ranks (ascending), without sorting the table.

    ``key`` must be an integer column, unique and never null (a line number,
    for example). Each pass counts, in one aggregation, how many rows fall in
    each of ``buckets`` equal-width slices of every still-open interval, then
    narrows each interval to the slice holding its rank. Unique integers put
    at most ``width`` rows in a slice of that width, so every pass shrinks the
    candidates by about ``buckets`` times; once an interval holds fewer than
    ``collect_below`` rows its keys are fetched and the rank read off. Each
    pass reads only the key column and, after the first, only the row groups
    whose statistics overlap an open interval.
    """
    wanted = sorted({int(r) for r in ranks})
    if not wanted:
        return {}
    k = F.col(key)
    bounds = df.agg(F.min(k).alias("lo"), F.max(k).alias("hi"), F.count(F.lit(1)).alias("n")).collect()[0]
    if bounds["n"] == 0:
        raise ValueError("no rows to select from")
    if wanted[0] < 1 or wanted[-1] > bounds["n"]:
        raise ValueError(f"ranks must lie in 1..{bounds['n']}")
    # Open searches: rank -> (lo exclusive, hi inclusive, rows at or below lo).
    open_: dict[int, tuple[int, int, int]] = {r: (bounds["lo"] - 1, bounds["hi"], 0) for r in wanted}
    found: dict[int, int] = {}
    while open_:
        intervals = sorted(set(open_.values()))
        sizes: dict[int, list[tuple[int, int]]] = {}
        # Intervals small enough by width can be fetched straight away.
        small = [iv for iv in intervals if iv[1] - iv[0] <= collect_below]
        large = [iv for iv in intervals if iv[1] - iv[0] > collect_below]
        if small:
            cond = None
            for lo, hi, _ in small:
                c = (k > lo) & (k <= hi)
                cond = c if cond is None else (cond | c)
            values = sorted(r[0] for r in df.where(cond).select(k).collect())
            for rank, (lo, hi, below) in list(open_.items()):
                if (lo, hi, below) in small:
                    inside = [v for v in values if lo < v <= hi]
                    found[rank] = inside[rank - below - 1]
                    del open_[rank]
        if not large:
            continue
        parts = []
        for idx, (lo, hi, _) in enumerate(large):
            width = -(-(hi - lo) // buckets)
            parts.append(F.when((k > lo) & (k <= hi),
                                F.struct(F.lit(idx).alias("iv"),
                                         F.floor((k - F.lit(lo) - 1) / F.lit(width)).cast("long").alias("b"))))
        tagged = df.select(F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("t"))
        counts = tagged.groupBy("t.iv", "t.b").agg(F.count(F.lit(1)).alias("n")).collect()
        for idx, iv in enumerate(large):
            sizes[idx] = sorted((r["b"], r["n"]) for r in counts if r["iv"] == idx)
        for rank, (lo, hi, below) in list(open_.items()):
            if (lo, hi, below) not in large:
                continue
            idx = large.index((lo, hi, below))
            width = -(-(hi - lo) // buckets)
            running = below
            for b, n in sizes[idx]:
                if running + n >= rank:
                    new_lo = lo + b * width
                    open_[rank] = (new_lo, min(hi, new_lo + width), running)
                    break
                running += n
    return found
