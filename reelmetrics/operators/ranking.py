"""Top-k ranking: overall, per group, and folded into ranked lists.

Per-group top-k uses ``row_number`` with a ``rank <= k`` filter. Spark turns
that pattern into a ``WindowGroupLimit`` on both sides of the shuffle, so each
task forwards at most k rows per group and a group with millions of candidates
(a gender, a genre) never lands whole in one task. Ties never lengthen a
list: every ordering ends in columns that make it total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 1 << 19


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows under ``order``, numbered from 1.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own k best and only those are merged. The rank is numbered after
    the cut, over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The k first rows of each group under ``order``, numbered from 1."""
    window = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window).cast("int"))
            .where(F.col(rank_col) <= k))


def spread_rows(df: DataFrame, rows: int, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, by ``keys`` to tasks of about ``rows_per_task`` rows; a small table stays as it is.

    A per-group top-k sorts what each task holds before it cuts. This keeps those sorts
    equally small for tables of any size. ``keys`` should nearly identify a row.
    """
    tasks = -(-rows // rows_per_task)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys) if tasks > 1 else df


def top_k_of_many_groups(df: DataFrame, group: Sequence[str], part: str, order: Sequence[Column], k: int,
                         rows: int) -> DataFrame:
    """``top_k_per_group`` for about ``rows`` rows in so many groups that each has few rows to cut.

    Nearly all rows then reach the last ranking, and a plain top-k deals them to a fixed number of tasks, which
    grow with the table. Here their number grows instead. ``df`` comes dealt by ``group`` and ``part``, a column
    that divides each group: a very large group is first cut in its parts, so that no task receives all its rows.
    """
    if rows <= ROWS_PER_TASK:
        return top_k_per_group(df.drop(part), group, order, k)
    best = top_k_per_group(df, [*group, part], order, k).drop("rank", part)
    return top_k_per_group(spread_rows(best, rows, group), group, order, k)


def ranked_lists(ranked: DataFrame, group: str, label: str, rank_col: str = "rank",
                 out_col: str = "labels") -> DataFrame:
    """One row per group with its labels in rank order; duplicates stay.

    Meant for the output of a top-k, so each list holds at most k labels.
    The order comes from sorting (rank, label) pairs, never from arrival order.
    """
    return (ranked.groupBy(group)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"),
                                                      F.col(label).alias("l")))).alias("_pairs"))
            .select(group, F.transform("_pairs", lambda p: p["l"]).alias(out_col)))
