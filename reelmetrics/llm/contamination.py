"""Search for short benchmark items inside long documents.

The containment of an item in a document is the share of the item's word shingles that the
document has. MinHash compares sets of like size only, so items are partitioned by size, and
each size class is searched in document windows about twice as long as its items, which overlap
so that an item lies whole in one of them. An item and a window are candidates if any of
``HASHES`` MinHash values is equal; items contained to 80 % are missed with a probability of
about one in a million. Candidates are verified against all shingles of the document.

An item with few distinct shingles is too small a part of any window for that. It has so many of
its shingles in an exact table that a document which contains the item has one of them. An item
shorter than a shingle is looked up as one run of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices
from .words import run_hashes, run_starts, word_hashes

HASHES = 64
LEAST = 16
ITEMS_A_PASS = 20_000


def _factors() -> np.ndarray:
    return np.random.default_rng(31).integers(0, 1 << 63, HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class Table:
    """Items by hash; a hash may belong to several items."""

    def __init__(self, keys: np.ndarray, items: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.items = keys[order], items[order]
        self.coarse = np.zeros(1 << 16, bool)
        self.coarse[(keys >> np.uint64(48)).astype(np.int64)] = True

    def matches(self, hashes: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a hash's owner and an item with that hash."""
        near = np.flatnonzero(self.coarse[(hashes >> np.uint64(48)).astype(np.int64)])
        left = np.searchsorted(self.keys, hashes[near])
        n = np.searchsorted(self.keys, hashes[near], "right") - left
        items = self.items[np.repeat(left - np.cumsum(n) + n, n) + np.arange(n.sum())]
        pairs = np.unique(np.stack((owner[np.repeat(near, n)], items)), axis=1) if len(items) else np.empty((2, 0), np.int64)
        return set(zip(*pairs.tolist(), strict=True))


class ItemIndex:
    """The shingles of a bounded number of items, the MinHash values of longer ones by size class, and exact tables for short ones."""

    def __init__(self, texts: pa.Array, size: int, containment: float) -> None:
        (words,), bounds = word_hashes(texts)
        runs, starts = run_hashes(words, size), run_starts(bounds, size)
        ends = np.searchsorted(starts, bounds)
        self.sets = [np.unique(runs[starts[a:b]]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.classes: dict[int, list[int]] = {}
        few: list[tuple[int, int]] = []
        for i, (own, a, b) in enumerate(zip(self.sets, ends[:-1], ends[1:], strict=True)):
            width = max(LEAST, 1 << max(0, int(b - a - 1)).bit_length())
            if width == LEAST or 2 * len(own) <= width:
                few.extend((int(x), i) for x in own[:int((1 - containment) * len(own) + 1e-9) + 1])
            else:
                self.classes.setdefault(width, []).append(i)
        self.few = Table(np.array([x for x, _ in few], np.uint64), np.array([i for _, i in few], np.int64))
        self.known = {(block, k): Table(np.array([(self.sets[i] * factor).min() for i in items]), np.array(items))
                      for block, items in self.classes.items() for k, factor in enumerate(_factors())}
        lengths = np.diff(bounds)
        self.short = {n: Table(run_hashes(words, n)[bounds[:-1][lengths == n]], np.flatnonzero(lengths == n))
                      for n in range(1, size) if (lengths == n).any()}

    def whole(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a document and an item shorter than a shingle that it has word for word."""
        found: set[tuple[int, int]] = set()
        for n, table in self.short.items():
            starts = run_starts(bounds, n)
            if len(starts):
                found |= table.matches(run_hashes(words, n)[starts], np.searchsorted(bounds, starts, "right") - 1)
        return found

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a document and an item that share a MinHash value in one of the document's windows, or a shingle in the exact table."""
        found = self.few.matches(hashes, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
        if not self.classes or not len(hashes):
            return found
        blocks = -(-np.diff(bounds) // LEAST)
        owner = np.repeat(np.arange(len(blocks)), blocks)
        first = bounds[owner] + LEAST * (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        for k, factor in enumerate(_factors()):
            low, own, width = np.minimum.reduceat(hashes * factor, first), owner, LEAST
            while width <= max(self.classes):
                window = low.copy()
                joined = own[1:] == own[:-1]
                window[:-1][joined] = np.minimum(low[:-1], low[1:])[joined]
                if (width, k) in self.known:
                    found |= self.known[width, k].matches(window, own)
                starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                place = np.arange(len(own)) - np.repeat(starts, np.diff([*starts, len(own)]))
                even = np.flatnonzero(place % 2 == 0)
                low, own, width = window[even], own[even], width * 2
        return found


def find_items(documents: DataFrame, items: DataFrame, containment: float = 0.8, size: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item contained in it.

    An item counts as contained if the document has at least the share ``containment`` of its
    distinct ``size``-word shingles, or an item of fewer words as a whole. Returns ``doc_id``, ``item_id``
    and ``containment``. Items and documents without words, or with a null text, match nothing. Items go to all
    tasks; more than ``ITEMS_A_PASS`` of them are searched in as many passes over the documents as
    needed. An ``item_id`` that occurs on several rows is reported for each matching row.
    """
    spark = documents.sparkSession
    passes = max(1, -(-items.count() // ITEMS_A_PASS))
    result = None
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).select("item_id", "text").toArrow().combine_chunks()
        ids = spark.sparkContext.broadcast(part["item_id"].combine_chunks() if part.num_rows else pa.array([], part.schema.field("item_id").type))
        index = spark.sparkContext.broadcast(ItemIndex(part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string()), size, containment))

        def search(batches: Iterator[pa.RecordBatch], ids=ids, index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 500):
                (words,), bounds = word_hashes(batch["text"])
                starts = run_starts(bounds, size)
                hashes = run_hashes(words, size)[starts] if len(starts) else words[:0]
                ends = np.searchsorted(starts, bounds)
                rows, found, shares, own, last = [], [], [], None, None
                for row, item in index.value.whole(words, bounds):
                    rows.append(row)
                    found.append(item)
                    shares.append(1.0)
                for row, item in sorted(index.value.candidates(hashes, ends)):
                    if row != last:
                        own, last = np.unique(hashes[ends[row]:ends[row + 1]]), row
                    wanted = index.value.sets[item]
                    share = np.isin(wanted, own, assume_unique=True).mean()
                    if share >= containment - 1e-12:
                        rows.append(row)
                        found.append(item)
                        shares.append(share)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(rows, pa.int64())), ids.value.take(pa.array(found, pa.int64())), pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "containment"])

        kind = items.schema["item_id"].dataType.simpleString()
        hits = documents.select("doc_id", "text").mapInArrow(search, f"doc_id long, item_id {kind}, containment double")
        result = hits if result is None else result.unionByName(hits)
    return result
