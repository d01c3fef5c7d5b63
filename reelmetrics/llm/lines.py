"""Removal of lines that many documents share, against an index of sorted runs.

The index holds a record for each line key: in how many documents it occurs, and which
document keeps it. Documents arrive in batches. A batch's keys are summed up, those that no
run holds yet (an anti-join) get their keeper, and the result is added as a new run. Runs lie
in levels: when a level has ``FANOUT`` runs, they are merged into one run of the next level, so
a key is rewritten once a level and a batch meets few runs.

A run is a table bucketed and sorted by key hash, so that runs are joined and merged bucket by
bucket without a shuffle.
"""

from __future__ import annotations

import string
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import kept

WHITE = " \t\n\x0b\f\r"
FANOUT = 3
KEY = ["key", "check"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


class LineIndex:
    """Sorted runs of line keys in the session's warehouse; ``close`` drops them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.levels = spark, [[]]
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _run(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid4().hex}"
        (rows.select(*KEY, "docs", "keeper").repartition(self.buckets, *KEY).write.format("parquet")
         .bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name))
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        rows = self.spark.table(names[0])
        for name in names[1:]:
            other = self.spark.table(name).select(*KEY, F.col("docs").alias("more"), F.col("keeper").alias("later"))
            rows = rows.join(other, KEY, "full").select(
                *KEY, (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"), F.coalesce("keeper", "later").alias("keeper"))
        return rows

    def add(self, keys: DataFrame) -> None:
        """Add a batch of distinct (``key``, ``check``, ``doc_id``); a key already known keeps its keeper."""
        batch = kept(keys.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")))
        new = batch.select(*KEY)
        for name in self.names():
            new = new.join(self.spark.table(name), KEY, "left_anti")
        new = new.withColumn("new", F.lit(True))
        self.levels[0].append(self._run(batch.join(new, KEY, "left").withColumn("keeper", F.when(F.col("new"), F.col("keeper")))))
        for level, names in enumerate(self.levels):
            if len(names) == FANOUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._run(self._merged(names)))
                self._drop(names)
                self.levels[level] = []

    def names(self) -> list[str]:
        """All runs, the oldest first."""
        return [name for names in reversed(self.levels) for name in names]

    def records(self) -> DataFrame:
        """Each key with its number of documents and its keeper."""
        return self._merged(self.names())

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        self._drop(self.names())
        self.levels = [[]]


def drop_shared_lines(documents: DataFrame, least_documents: int = 3, least_length: int = 20, batches: int = 4) -> DataFrame:
    """Remove lines found in at least ``least_documents`` documents, except in the largest ``doc_id`` that has them.

    Lines are compared by ``line_key``; keys shorter than ``least_length`` characters always stay.
    Returns ``doc_id``, ``text`` (the lines that stay), ``n_lines`` and ``n_dropped``. A null or empty
    text is one empty line. ``doc_id`` must be unique; other columns are ignored.
    """
    spark = documents.sparkSession
    source = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.transform(F.split("text", "\n"), line_key)
    long = F.array_distinct(F.filter(lines, lambda x: F.length(x) >= least_length))
    keys = kept(source.select("doc_id", F.explode(long).alias("line")).select(
        "doc_id", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check")))
    cuts = source.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    bounds = [None, *sorted(set(cuts), reverse=True), None]
    index = LineIndex(spark)
    for above, below in zip(bounds[1:], bounds[:-1], strict=True):
        inside = F.lit(True) if above is None else F.col("doc_id") > above
        index.add(keys.where(inside if below is None else inside & (F.col("doc_id") <= below)))
    shared = kept(index.records().where(F.col("docs") >= least_documents).select(*KEY, "keeper"))
    index.close()
    gone = (keys.join(shared, KEY).where(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_list("key").alias("gone")))
    stays = F.filter(F.split("text", "\n"), lambda x: (F.length(line_key(x)) < least_length) | ~F.array_contains("gone", F.xxhash64(line_key(x))))
    told = source.join(gone, "doc_id", "left").withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
    told = told.withColumn("stays", F.when(F.col("gone").isNotNull(), stays))
    return told.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join("stays", "\n")).alias("text"), "n_lines",
                       F.when(F.col("gone").isNull(), F.lit(0)).otherwise(F.col("n_lines") - F.size("stays")).cast("long").alias("n_dropped"))
