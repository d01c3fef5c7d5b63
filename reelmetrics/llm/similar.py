"""Join of all documents whose word shingles are similar, with Bayesian pruning of candidates.

Documents with the same words form one variant; only variants are compared. MinHash
bands bring variants together. Inside a band's bucket the MinHash values of two variants
are compared a few at a time, and a pair is dropped as soon as the posterior probability
that its similarity reaches the threshold is below ``tolerance``. The pairs that stay
join variants into loose groups, and within each loose group they are verified by their
exact shingle sets.

Large buckets and groups are cut into chunks, and every two chunks meet in a task of
their own. A task returns a row for each document, not for each pair, so that a group of
many copies never becomes a table of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import flat, lists, slices, sorted_groups
from .components import components
from .storage import kept
from .words import mixed, run_hashes, word_hashes

BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
STEP = 16
CHUNK = 256


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After each step of compared values, the fewest equal ones with which a pair stays.

    With a uniform prior on the similarity, m equal values of n give a Beta(m + 1, n - m + 1)
    posterior; its mass above ``threshold`` equals the chance of at most m successes in n + 1
    trials of that probability.
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        mass, m = 0.0, 0
        while True:
            mass += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if mass >= tolerance:
                break
            m += 1
        least.append(m)
    return tuple(least)


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashes of each text's shingles with their bounds, and two hashes of its whole word sequence.

    A text of fewer than ``size`` words has one shingle, all its words; one without words has none.
    """
    words, bounds = word_hashes(column, kinds=2)
    n = np.diff(bounds)
    short = (n > 0) & (n < size)
    counts = np.where(short, 1, np.maximum(n - size + 1, 0))
    ends = np.concatenate(([0], np.cumsum(counts)))
    place = np.arange(len(words[0])) - np.repeat(bounds[:-1], n)
    whole = []
    for h in words:
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(h + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))))
        whole.append(mixed(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64)))
    runs = run_hashes(words[0], size)
    out = np.empty(ends[-1], np.uint64)
    row = np.repeat(np.arange(len(n)), counts)
    inner = ~short[row]
    at = np.arange(len(out)) - ends[row] + bounds[row]
    out[inner] = runs[at[inner]]
    out[~inner] = whole[0][row[~inner]]
    return out, ends, whole


def minhashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values for each set of at least one hash."""
    factors = np.random.default_rng(20).integers(0, 1 << 63, HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(bounds) - 1, HASHES), np.uint64)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(hashes * factor, bounds[:-1])
    return out


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 500):
        hashes, bounds, whole = shingles(batch["text"], size)
        some = np.diff(bounds) > 0
        values = minhashes(hashes, np.concatenate((bounds[:-1][some], bounds[-1:]))) if some.any() else np.empty((0, HASHES), np.uint64)
        bands = np.stack([run_hashes(values[:, b * ROWS:(b + 1) * ROWS].ravel(), ROWS)[::ROWS] + np.uint64(b) for b in range(BANDS)], 1) if len(values) else values[:, :BANDS]
        ids = batch["doc_id"].filter(pa.array(some))
        n = len(values)
        yield pa.RecordBatch.from_arrays([
            ids, *(pa.array(x[some].view(np.int64)) for x in whole),
            lists((values >> np.uint64(48)).astype(np.uint16), np.arange(n + 1) * HASHES),
            pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), pa.array(bands.reshape(-1).view(np.int64)))],
            ["doc_id", "high", "low", "signature", "bands"])


def likely(values: np.ndarray, i: int, others: np.ndarray, least: tuple[int, ...]) -> np.ndarray:
    """Those of ``others`` that may reach the threshold with row ``i``, by comparing ``STEP`` values at a time."""
    equal = np.zeros(len(others), np.int64)
    for step, fewest in enumerate(least):
        at = slice(step * STEP, (step + 1) * STEP)
        equal += (values[others, at] == values[i, at]).sum(1)
        stay = equal >= fewest
        if not stay.all():
            others, equal = others[stay], equal[stay]
        if not len(others):
            break
    return others


def _labels(pairs: list[tuple[int, np.ndarray]], n: int) -> np.ndarray:
    """The smallest row that each of ``n`` rows is linked with, directly or not."""
    label = np.arange(n)
    while True:
        before = label.copy()
        for i, others in pairs:
            low = min(label[i], label[others].min())
            label[i] = low
            label[others] = low
        label = label[label]
        if (label == before).all():
            return label


def _met(df: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """Rows of each group of two or more, sent once to every two chunks of their group that must meet."""
    df = df.join(sizes.where("size > 1"), group)
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), chunks).cast("int")
    return (df.withColumn("chunk", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
            .withColumn("left", F.least("chunk", "other")).withColumn("right", F.greatest("chunk", "other"))
            .drop("size", "other").repartition(group, "left", "right").sortWithinPartitions(group, "left", "right"))


def _meeting(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a meeting with the later rows that it must be compared with."""
    chunk = table["chunk"].to_numpy()
    mixed_chunks = table["left"][0].as_py() != table["right"][0].as_py()
    for i in range(len(chunk) - 1):
        others = np.arange(i + 1, len(chunk))
        yield i, others[chunk[i + 1:] != chunk[i]] if mixed_chunks else others


def _pruned(least: tuple[int, ...]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["bucket", "left", "right"]):
            values = flat(table["signature"].combine_chunks(), np.uint16)[0].reshape(-1, HASHES)
            pairs = [(i, found) for i, others in _meeting(table) if len(found := likely(values, i, others, least))]
            if pairs:
                ids, label = table["doc_id"].to_numpy(), _labels(pairs, len(values))
                own = np.flatnonzero(label != np.arange(len(label)))
                yield pa.RecordBatch.from_pydict({"a": ids[own], "b": ids[label[own]]})
    return run


def _verified(least: tuple[int, ...], threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["loose", "left", "right"]):
            values = flat(table["signature"].combine_chunks(), np.uint16)[0].reshape(-1, HASHES)
            sets, bounds = flat(table["shingles"].combine_chunks(), np.uint64)
            known, sets = np.unique(sets, return_inverse=True)
            count, copies = np.diff(bounds), table["copies"].to_numpy()
            links, pairs = np.zeros(len(count), np.int64), []
            member = np.zeros(len(known), bool)
            for i, others in _meeting(table):
                others = likely(values, i, others, least)
                if not len(others):
                    continue
                own = sets[bounds[i]:bounds[i + 1]]
                member[own] = True
                if len(others) * 4 > len(count):
                    shared = np.add.reduceat(member[sets], bounds[:-1], dtype=np.int64)[others]
                else:
                    shared = np.array([member[sets[bounds[j]:bounds[j + 1]]].sum() for j in others])
                member[own] = False
                others = others[shared >= threshold * (count[i] + count[others] - shared) - 1e-9]
                if len(others):
                    links[i] += copies[others].sum()
                    links[others] += copies[i]
                    pairs.append((i, others))
            ids, label = table["doc_id"].to_numpy(), _labels(pairs, len(count))
            yield pa.RecordBatch.from_pydict({"a": ids, "b": ids[label], "links": links})
    return run


def similar_documents(documents: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-6) -> DataFrame:
    """Each document with its class of near duplicates and its number of similar documents.

    Two documents are linked if the Jaccard similarity of their sets of ``size``-word shingles is
    at least ``threshold``; linked documents share a class, named after its smallest ``doc_id``.
    Returns ``doc_id``, ``class_id`` and ``links``, the number of other documents linked with this
    one. A document of fewer than ``size`` words has one shingle, all its words; one without words
    (or with a null text) is linked with none.
    """
    least = least_matches(threshold, tolerance)
    signed = kept(documents.select("doc_id", "text").mapInArrow(
        lambda batches: _signed(batches, size), "doc_id long, high long, low long, signature binary, bands array<long>"))
    variants = kept(signed.groupBy("high", "low").agg(F.min("doc_id").alias("variant"), F.count("*").alias("copies")))
    one = variants.select(F.col("variant").alias("doc_id"), "copies")
    firsts = signed.join(one, "doc_id", "left_semi")
    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    met = _met(buckets, "bucket", buckets.groupBy("bucket").agg(F.count("*").alias("size"))
               .where("size > 1")).select("doc_id", "bucket", "chunk", "left", "right")
    met = (met.join(signed.select("doc_id", "signature"), "doc_id")
           .repartition("bucket", "left", "right").sortWithinPartitions("bucket", "left", "right"))
    loose = kept(components(met.mapInArrow(_pruned(least), "a long, b long")))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            hashes, bounds, _ = shingles(batch["text"], size)
            values = (minhashes(hashes, bounds) >> np.uint64(48)).astype(np.uint16)
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["loose"], batch["copies"], lists(values, np.arange(len(values) + 1) * HASHES),
                lists(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))], ["doc_id", "loose", "copies", "signature", "shingles"])

    members = loose.select(F.col("id").alias("doc_id"), F.col("component").alias("loose")).join(one, "doc_id")
    sets = documents.select("doc_id", "text").join(members, "doc_id").mapInArrow(
        with_sets, "doc_id long, loose long, copies long, signature binary, shingles binary")
    sizes = loose.groupBy(F.col("component").alias("loose")).agg(F.count("*").alias("size"))
    found = kept(_met(sets, "loose", sizes).mapInArrow(_verified(least, threshold), "a long, b long, links long"))
    classes = components(found.select("a", "b")).withColumnRenamed("id", "variant")
    links = found.groupBy(F.col("a").alias("variant")).agg(F.sum("links").alias("links"))
    per_variant = (variants.join(classes, "variant", "left").join(links, "variant", "left")
                   .select("high", "low", F.coalesce("component", "variant").alias("class_id"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    told = signed.select("doc_id", "high", "low").join(per_variant, ["high", "low"]).drop("high", "low").dropDuplicates(["doc_id"])
    return (documents.select("doc_id").join(told, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0).cast("long")).alias("links")))
