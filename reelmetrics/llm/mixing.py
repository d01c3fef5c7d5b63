"""A training mixture that takes exact amounts from each source and spreads them over output shards.

Each source's documents stand in a fixed random order and form a stream of words, which
repeats after its end. The stream is cut into blocks, and a source's target is a number of
blocks. A tree splits those numbers: at each node the blocks of all sources are dealt to the
left and right half of the output shards as if drawn without replacement, that is, by a
multivariate hypergeometric distribution. The leaves say how many blocks of each source a shard
gets. Shards draw them from the source's permuted blocks, so that each has blocks from all over
the stream and none has another's. A document belongs to the block in which it begins and stays
whole. At the end each shard puts its documents into random order.
"""

from __future__ import annotations

from math import gcd

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .offsets import with_offset

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1 << 16


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: list[int], weights: list[float], total: float, repeats: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``repeats`` times a source's size goes to the others, by weight."""
    targets, left = [0.0] * len(sizes), set(range(len(sizes)))
    while left:
        share = (total - sum(targets)) / sum(weights[i] for i in left)
        full = [i for i in left if share * weights[i] > repeats * sizes[i]]
        for i in full or left:
            targets[i] = float(repeats * sizes[i]) if full else share * weights[i]
        left = left.difference(full) if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), dealt down a tree of hypergeometric splits."""
    if shards == 1:
        return quotas[None, :]
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * (shards // 2) // shards, method="marginals")
    return np.concatenate((split_quotas(left, shards // 2, rng), split_quotas(quotas - left, shards - shards // 2, rng)))


def source_sizes(documents: DataFrame) -> list[tuple[str | None, int]]:
    """Words of each source, by code point with null last; a row for each source comes to the driver."""
    found = documents.groupBy("source").agg(F.sum(word_count("text")).alias("size")).collect()
    return sorted(((r["source"], r["size"]) for r in found), key=lambda x: (x[0] is None, x[0] or ""))


def block_step(blocks: int) -> int:
    """A step that visits all of so many blocks, one after another far apart."""
    step = max(1, round(blocks * 0.618))
    while gcd(step, blocks) > 1:
        step += 1
    return step


def mix(documents: DataFrame, sizes: list[tuple[str | None, int]], targets: list[float], shards: int = 16, seed: int = 7,
        blocks: int = BLOCKS) -> DataFrame:
    """What the mixture takes from each document, and which shard gets it.

    ``targets`` are words for each entry of ``sizes`` (from ``source_sizes``), at most twice its size.
    Returns ``document`` (a struct of the document's columns), ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` and ``uses``, an array of (``pass``, ``n_words``, ``block``, ``shard``, ``place``): ``pass`` is 0 for the
    first and 1 for the repeated use, ``n_words`` counts from the document's start, and ``place`` orders a shard's
    documents. Documents that are not taken, also those without words, have no uses. Only the last
    document of a source's target is cut. All sources together have about ``blocks`` blocks.
    """
    words = np.array([round(t) for t in targets], np.int64)
    block = max(1, -(-int(words.sum()) // blocks))
    rng = np.random.default_rng(seed)
    quotas = -(-words // block)
    ends = np.cumsum(split_quotas(quotas, shards, rng), 0) if len(words) else np.zeros((shards, 0), np.int64)
    table = documents.sparkSession.createDataFrame(
        [(name, size, float(t), int(w), int(n), block_step(int(n)), int(rng.integers(max(1, n))), ends[:-1, i].tolist())
         for i, ((name, size), t, w, n) in enumerate(zip(sizes, targets, words, quotas, strict=True))],
        "source_ string, source_size long, target double, words_ long, blocks_ long, step_ long, shift_ long, ends_ array<long>")
    rows = documents.select(F.struct(*documents.columns).alias("document"), "doc_id", "source", word_count("text").alias("size"))
    rows = with_offset(rows, "source", F.col("size"), "doc_id", seed)

    def use(turn: int) -> Column:
        start = F.col("offset") + turn * F.col("source_size")
        at = F.floor(start / block)
        drawn = F.pmod(at * F.col("step_") + F.col("shift_"), F.greatest("blocks_", F.lit(1)))
        return F.struct(F.lit(turn).alias("pass"), F.least("size", F.col("words_") - start).alias("n_words"), at.alias("block"),
                        F.size(F.filter("ends_", lambda end: end <= drawn)).alias("shard"),
                        F.xxhash64(F.lit(seed), "doc_id", F.lit(turn)).alias("place"))

    return (rows.join(table, F.col("source").eqNullSafe(F.col("source_")))
            .withColumn("uses", F.filter(F.array(use(0), use(1)), lambda x: x["n_words"] > 0))
            .select("document", "doc_id", "size", "source_size", "target", "uses"))


def mixed_documents(mixture: DataFrame) -> DataFrame:
    """The mixture as documents, shard by shard in each shard's random order: one row for each use, cut to the words taken.

    Documents without words stay, once each, before all others.
    """
    uses = mixture.select("document", "size", F.explode_outer("uses").alias("use")).where(F.col("use").isNotNull() | (F.col("size") == 0))
    uses = uses.orderBy("use.shard", "use.place")
    cut = F.array_join(F.slice(F.regexp_extract_all("document.text", F.lit(WORD), 0), 1, F.col("use.n_words").cast("int")), " ")
    text = F.when(F.col("use.n_words") < F.col("size"), cut).otherwise(F.col("document.text"))
    return uses.select(F.col("document").withField("text", text).alias("document")).select("document.*")
