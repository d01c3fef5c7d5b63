"""Joins of a large table with a table that has one row per id.

``spread_join`` moves the large table once for every join. Where many steps need the same large
table, ``home_column`` deals it to fixed tasks once, its homes, and ``local_joins`` lets later joins
bring the small tables there. Only one small row per home and id then moves at each step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.operators.ranking import spread_rows


def spread_join(large: DataFrame, small: DataFrame, keys: Sequence[str], spread_by: str, how: str = "inner",
                copies: int = 16, rows: int = 0) -> DataFrame:
    """Join on ``keys`` so that the rows of one very frequent key meet their partner in ``copies`` tasks.

    Every row of ``small`` is repeated ``copies`` times, and the rows of
    ``large`` choose a copy by a hash of ``spread_by``. The result is that of a
    plain join; ``how`` may be 'inner' or 'left'. Given the number of ``rows``
    of ``large``, the number of tasks grows with it (see ``spread_rows``).

    Spark's size estimate leaves out the copies, so it would broadcast tables that are far too large for
    that, through the driver. The sort-merge join keeps them in the tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    spread = large.withColumn("_copy", F.pmod(F.xxhash64(spread_by), F.lit(copies)).cast("int"))
    repeated = small.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    dealt = spread_rows(spread, rows, [*keys, "_copy"])
    return dealt.join(repeated.hint("merge"), [*keys, "_copy"], how).drop("_copy")


def home_column(spark: SparkSession, by: str, homes: int) -> Column:
    """One of ``homes`` numbers by a hash of column ``by``; ``repartition(homes, <that column>)`` gives each number its own task.

    Plain numbers 0, 1, 2, ... would leave about a third of the tasks empty and give others several numbers.
    """
    numbers = (spark.range(64 * homes).groupBy(F.pmod(F.hash("id"), F.lit(homes)).alias("task")).agg(F.min("id").alias("id"))
               .orderBy("task").collect())
    choices = F.array(*[F.lit(row.id).cast("long") for row in numbers])
    return F.element_at(choices, (F.pmod(F.xxhash64(by), F.lit(len(numbers))) + 1).cast("int"))


@contextmanager
def local_joins(spark: SparkSession) -> Iterator[None]:
    """Joins planned inside leave tables where they are if both are dealt by the same one of the join columns."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
