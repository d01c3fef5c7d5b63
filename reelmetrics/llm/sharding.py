"""Shards of nearly equal bytes whose documents are alike in their metadata.

A k-d tree splits the corpus: each part is cut at the weighted median of the metadata
dimension in which it is widest, until every leaf holds the bytes of one shard. Medians
come from histograms: each pass counts the bytes of a part in equal slices of its range
and looks closer at the slice that holds the median. A value shared by too many bytes is
cut further by the text's checksum. Equal texts take the metadata of the first of them and are
cut as one, so that they share a shard; only if they exceed its size are they cut by
document id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import spread_join
from .offsets import with_offset
from .storage import kept

SLICES = 1024
HIGHEST = (1 << 63) - 1


@dataclass
class Part:
    """A node of the tree: its first shard, how many shards it becomes and its cut's search."""

    first: int
    leaves: int
    dimension: int = 0
    want: float = 0.0
    near: float = 0.0
    whole: float = 0.0
    fixed: list[int] = field(default_factory=list)
    low: int = 0
    high: int = 0
    cut: tuple[int, ...] | None = None


def _narrow(part: Part, slices: list, ranges: list[tuple[int, int]]) -> None:
    """Find the cut of ``part`` in the byte counts of its slices, or the slice to look at next."""
    depth, seen, last = len(part.fixed), 0, part.low - 1
    for row in slices:
        if seen + row["bytes"] <= part.want:
            seen, last = seen + row["bytes"], row["high"]
            continue
        single = row["low"] == row["high"]
        if row["bytes"] <= part.near or (single and (depth == 2 or (depth == 1 and row["bytes"] <= part.whole))):
            closer = seen + row["bytes"] - part.want < part.want - seen
            last = row["high"] if closer else last
            break
        part.want -= seen
        if single:
            part.fixed.append(row["low"])
            part.low, part.high = ranges[depth]
        else:
            part.low, part.high = row["low"], row["high"]
        return
    part.cut = (*part.fixed, last, *[HIGHEST] * (2 - depth))


def _literals(spark: SparkSession, rows: list[tuple[int, ...]], schema: str) -> DataFrame:
    """A small table of integers as SQL values, which needs no Python in any task."""
    columns = [column.split() for column in schema.split(", ")]
    values = ", ".join(f"({', '.join(map(str, row))})" for row in rows)
    table = spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(name for name, _ in columns)})")
    return table.select(*(F.col(name).cast(kind).alias(name) for name, kind in columns))


def _alike(rows: DataFrame, names: list[str]) -> DataFrame:
    """Give equal texts the metadata of the one with the smallest id."""
    key = ["size", "text_crc32", "digest"]
    firsts = (rows.groupBy(*key).agg(F.min(F.struct("doc_id", *names)).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    joined = spread_join(rows, firsts, key, "doc_id", "left")
    return joined.select("doc_id", "shard", "size", "text_crc32", *(F.coalesce(f"first.{n}", n).alias(n) for n in names))


def kd_shards(documents: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Give each document a shard and a slot within it, with nearly equal bytes in every shard.

    Pass the number of ``shards`` or the ``target_bytes`` of each. ``dimensions`` are integer
    expressions over ``documents``; by default source, language and size. Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text plus 1; null counts as empty), ``text_crc32``, ``shard`` and
    ``slot``, gapless from 0. Null metadata counts as 0. An empty table gives an empty result; a
    single document is never cut, nor are equal texts that fit into a shard, so a shard can miss its share by their size.
    """
    text = F.coalesce("text", F.lit(""))
    dimensions = dimensions or {"source": F.crc32("source"), "lang": F.crc32("lang"), "size": F.octet_length("text")}
    names = [f"d{i}" for i in range(len(dimensions))]
    rows = kept(_alike(documents.select(
        "doc_id", F.lit(0).alias("shard"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("digest"), *(F.coalesce(x.cast("long"), F.lit(0)).alias(n) for n, x in zip(names, dimensions.values(), strict=True))), names))
    spans = [*names, "text_crc32", "doc_id"]
    whole = rows.agg(F.sum("size").alias("bytes"), *(f(n).alias(f"{k}_{n}") for n in spans for k, f in (("low", F.min), ("high", F.max)))).first()
    total = whole["bytes"] or 0
    if shards is None:
        if not target_bytes or target_bytes < 1:
            raise ValueError("pass shards or a positive target_bytes")
        shards = max(1, round(total / target_bytes))
    ranges = [(whole[f"low_{n}"], whole[f"high_{n}"]) for n in spans]
    placed = rows
    parts = [Part(0, shards)] if total else []
    while parts := [p for p in parts if p.leaves > 1]:
        spark, open_parts = documents.sparkSession, {p.first: p for p in parts}
        for row in placed.groupBy("shard").agg(F.sum("size").alias("bytes"), *(f(n).alias(f"{k}_{n}") for n in names for k, f in (("low", F.min), ("high", F.max)))).collect():
            if part := open_parts.get(row["shard"]):
                width = [(row[f"high_{n}"] - row[f"low_{n}"]) / max(1, high - low) for n, (low, high) in zip(names, ranges, strict=False)]
                part.dimension = width.index(max(width))
                part.low, part.high = (row[f"{k}_{names[part.dimension]}"] for k in ("low", "high"))
                part.want = row["bytes"] * (part.leaves // 2) / part.leaves
                part.near = row["bytes"] / part.leaves / 1000
                part.whole = total / shards
        while searched := [p for p in parts if p.cut is None]:
            table = _literals(
                spark, [(p.first, p.dimension, len(p.fixed), *(p.fixed + [0, 0])[:2], p.low, p.high) for p in searched],
                "shard int, dimension int, depth int, f0 long, f1 long, low long, high long")
            key = F.get(F.array(*names), "dimension")
            value = F.get(F.array(key, "text_crc32", "doc_id"), "depth")
            at = F.floor((F.col("value") - F.col("low")).cast("double") * SLICES / (F.col("high") - F.col("low") + 1))
            found = (placed.join(F.broadcast(table), "shard")
                     .where(((F.col("depth") < 1) | (key == F.col("f0"))) & ((F.col("depth") < 2) | (F.col("text_crc32") == F.col("f1"))))
                     .withColumn("value", value).where(F.col("value").between(F.col("low"), F.col("high"))).groupBy("shard", at.alias("at"))
                     .agg(F.sum("size").alias("bytes"), F.min("value").alias("low"), F.max("value").alias("high"))
                     .collect())
            for p in searched:
                _narrow(p, sorted((r for r in found if r["shard"] == p.first), key=lambda r: r["at"]), ranges[-2:])
        cuts = _literals(spark, [(p.first, p.dimension, p.leaves // 2, *p.cut) for p in parts],
                         "shard int, dimension int, left int, c0 long, c1 long, c2 long")
        beyond = F.struct(F.get(F.array(*names), "dimension").alias("c0"), F.col("text_crc32").alias("c1"), F.col("doc_id").alias("c2")) > F.struct("c0", "c1", "c2")
        # Written after each level, so that plans stay small however many levels there are.
        placed = kept(placed.join(F.broadcast(cuts), "shard", "left")
                  .withColumn("shard", F.col("shard") + F.when(beyond & F.col("left").isNotNull(), F.col("left")).otherwise(0)).drop(*cuts.columns[1:]))
        parts = [x for p in parts for x in (Part(p.first, p.leaves // 2), Part(p.first + p.leaves // 2, p.leaves - p.leaves // 2))]
    return with_offset(placed, "shard", F.lit(1), "doc_id").select("doc_id", "size", "text_crc32", "shard", F.col("offset").alias("slot"))
