"""Removal of word passages that already occur earlier in the corpus.

Two occurrences of a passage of ``length`` words are found by their windows: runs
of ``length`` consecutive words. Counting every window exactly would shuffle a row
for each word of the corpus, so a count-min sketch sorts out most windows first:

1. Every task sketches its documents. A window is represented by its anchor, the
   run of ``ANCHOR_WORDS`` words with the smallest hash inside it. Equal windows
   have equal anchors at equal places, so an anchor occurs at least as often as
   each of its windows, and a window costs a seventh of a counter.
2. The merged sketch, of a fixed size, goes to all tasks. Collisions only raise its
   counts, so each window that occurs twice is estimated as repeated.
3. Windows estimated as repeated are grouped exactly, by 128 bits of hash, to find
   the document that holds each first. The others lose the words it covers.

A corpus far beyond ``cells`` makes step 3 group more windows than need be; it never
loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import lists, slices
from .storage import kept
from .words import mixed, run_hashes, run_starts, text_bytes, word_hashes, word_spans

ANCHOR_WORDS = 8
SLABS = 64


def _anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``length`` words, the smallest hash of a shorter run inside it and that run's position."""
    short = min(ANCHOR_WORDS, length)
    value = run_hashes(words, short)
    place = np.arange(len(value))
    width, span = 1, length - short + 1
    while width < span:
        step = min(width, span - width)
        later = value[step:] < value[:-step]
        place = np.where(later, place[step:], place[:-step])
        value = np.where(later, value[step:], value[:-step])
        width += step
    return value, place


def _cells(values: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each value in both rows of the sketch."""
    half = np.uint64(cells // 2)
    return [(mixed(values + np.uint64(k * 0x632BE59BD9B4E019)) % half + np.uint64(k) * half).astype(np.int64) for k in (0, 1)]


def repeat_sketch(documents: DataFrame, length: int, cells: int) -> np.ndarray:
    """The cells that at least two anchors of the corpus fall into, as bits."""
    slab = cells // SLABS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            (words,), bounds = word_hashes(batch["text"])
            starts = run_starts(bounds, length)
            value, place = _anchors(words, length) if len(starts) else (words[:0], starts)
            place = place[starts]
            value = value[starts[np.flatnonzero(np.diff(place, prepend=-1))]]
            hit = np.sort(np.concatenate(_cells(value, cells)))
            hit = hit[np.concatenate((np.ones(min(2, len(hit)), bool), hit[2:] != hit[:-2]))]
            ends = np.searchsorted(hit, np.arange(SLABS + 1) * slab)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLABS, dtype=np.int32)), lists((hit % slab).astype(np.uint32), ends)], ["slab", "hits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for key, hits in zip(batch["slab"].to_pylist(), batch["hits"], strict=True):
                once, twice = seen.setdefault(key, (np.zeros(slab, bool), np.zeros(slab, bool)))
                hit = np.frombuffer(hits.as_buffer(), np.uint32)
                twice[hit[once[hit]]] = True
                twice[hit[1:][hit[1:] == hit[:-1]]] = True
                once[hit] = True
        for key, (_, twice) in seen.items():
            yield pa.RecordBatch.from_pydict({"slab": pa.array([key], pa.int32()), "bits": [np.packbits(twice).tobytes()]})

    merged = (documents.select("text").mapInArrow(sketch, "slab int, hits binary")
              .repartition(SLABS // 4, "slab").mapInArrow(merge, "slab int, bits binary"))
    bits = np.zeros((SLABS, slab // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["slab"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _repeated(words: np.ndarray, starts: np.ndarray, length: int, bits: np.ndarray) -> np.ndarray:
    """Those starts whose window the sketch estimates to occur at least twice."""
    if not len(starts):
        return starts
    value = _anchors(words, length)[0][starts]
    hot = np.ones(len(starts), bool)
    for cell in _cells(value, len(bits) * 8):
        hot &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return starts[hot]


def drop_repeated_passages(documents: DataFrame, length: int = 20, cells: int = 1 << 28) -> DataFrame:
    """Remove each word covered by a window of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further up in the same
    document. ``documents`` needs a unique ``doc_id`` and a ``text``; other columns are
    ignored. Returns ``doc_id``, ``text`` (the words that stay, joined by one space),
    ``n_words`` and ``n_removed``. Texts shorter than a window keep all their words; a null
    text counts as one without words. A null ``doc_id`` comes after all others. ``cells`` (a multiple of 1024) sets the sketch's size:
    an eighth of so many bytes.
    """
    if length < 1 or cells % 1024:
        raise ValueError("length must be positive and cells a multiple of 1024")
    spark = documents.sparkSession
    source = documents.select("doc_id", "text")
    bits = spark.sparkContext.broadcast(repeat_sketch(source, length, cells))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = word_hashes(batch["text"], kinds=2)
            at = _repeated(hashes[0], run_starts(bounds, length), length, bits.value)
            high, low = (run_hashes(h, length)[at].view(np.int64) for h in hashes)
            row = np.searchsorted(bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), batch["doc_id"].take(pa.array(row))], ["high", "low", "doc_id"])

    first = (source.mapInArrow(candidates, "high long, low long, doc_id long")
             .groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"))
             .groupBy("doc_id").agg(F.collect_list("high").alias("first")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            (words,), bounds = word_hashes(batch["text"])
            at = _repeated(words, run_starts(bounds, length), length, bits.value)
            window = run_hashes(words, length)[at].view(np.int64) if len(at) else at
            ends = np.searchsorted(at, bounds)
            data, texts = text_bytes(batch["text"])
            out, removed = [], []
            for i in range(batch.num_rows):
                own = window[ends[i]:ends[i + 1]]
                n = int(bounds[i + 1] - bounds[i])
                text = data[texts[i]:texts[i + 1]].tobytes().split()
                if len(own):
                    firsts = batch["first"][i].values
                    firsts = np.unique(firsts.to_numpy()) if firsts is not None else own[:0]
                    _, earliest = np.unique(own, return_index=True)
                    stays = np.zeros(len(own), bool)
                    stays[earliest] = np.isin(own[earliest], firsts)
                    edge = np.zeros(n + 1, np.int64)
                    gone = at[ends[i]:ends[i + 1]][~stays] - bounds[i]
                    np.add.at(edge, gone, 1)
                    np.add.at(edge, gone + length, -1)
                    keep = np.cumsum(edge[:n]) == 0
                    text = [w for w, k in zip(text, keep.tolist(), strict=True) if k]
                removed.append(n - len(text))
                out.append(b" ".join(text))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(out, pa.binary()).cast(pa.string()),
                pa.array(np.diff(bounds)), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    first = kept(first.withColumnRenamed("doc_id", "holder"))
    found = source.join(first, F.col("doc_id").eqNullSafe(F.col("holder")), "left").drop("holder")
    return found.mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")
