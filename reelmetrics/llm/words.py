"""Hashes of the words and word runs of whole texts, computed for an Arrow column at a time.

A word is a maximal run of characters other than space and the control
characters 9 to 13. Hashes are 64 bits wide. Texts are worked through in
pieces of a few megabytes cut between words, so that memory beyond the Arrow
batch grows with the number of words only, also for one very long text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_MASK = (1 << 64) - 1
_BYTES = np.arange(256)
SOLID = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
LETTERS = (_BYTES > 127) | ((_BYTES | 32 >= 97) & (_BYTES | 32 <= 122))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base & _MASK, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one entry more than texts); null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of each word, a run of bytes that are true in the table ``inside``."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    solid = np.empty(len(data) + 1, bool)
    solid[:-1] = inside[data]
    solid[-1] = False
    edge = np.empty(len(data) + 1, bool)
    edge[1:] = ~solid[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(solid & edge)
    ends = np.flatnonzero(solid[:-1] & edge_after(solid, bounds)) + 1
    return starts, ends


def edge_after(solid: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each byte is the last before white space or before the next text."""
    last = ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds <= len(last))]
    last[inner - 1] = True
    return last


def word_hashes(column: pa.Array, lower: bool = False, kinds: int = 1, inside: np.ndarray = SOLID) -> tuple[list[np.ndarray], np.ndarray]:
    """``kinds`` independent hashes of every word, and where each text's words begin (one entry more than texts).

    With ``inside=LETTERS`` a word is a run of letters, and all else separates words.
    """
    data, bounds = text_bytes(column)
    found: list[list[np.ndarray]] = [[] for _ in range(kinds)]
    counts = np.zeros(len(bounds), np.int64)
    at = 0
    while at < len(data):
        end = _cut(data, bounds, at)
        piece = data[at:end]
        first, last = np.searchsorted(bounds, [at, end], "left")
        starts, ends = word_spans(piece, np.unique(np.concatenate(([0], bounds[first:last] - at, [end - at]))), inside)
        if lower:
            piece = piece + np.uint8(32) * ((piece >= 65) & (piece <= 90))
        np.add.at(counts, np.searchsorted(bounds, starts + at, "right"), 1) if len(starts) < 64 else _count(counts, bounds, starts + at)
        for k in range(kinds):
            found[k].append(_span_hashes(piece, starts, ends, _BASES[k]))
        at = end
    hashes = [np.concatenate(x) if x else np.empty(0, np.uint64) for x in found]
    return hashes, np.cumsum(counts)


def _count(counts: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> None:
    text = np.searchsorted(bounds, starts, "right")
    counts += np.bincount(text, minlength=len(counts))[:len(counts)]


def _cut(data: np.ndarray, bounds: np.ndarray, at: int) -> int:
    """The end of the piece that begins at ``at``: a text's end or white space; a longer word stays whole."""
    end = at + PIECE_BYTES
    while end < len(data):
        window = data[end:end + 4096]
        gaps = np.flatnonzero((window == 32) | ((window >= 9) & (window <= 13)))
        text_end = bounds[np.searchsorted(bounds, end)]
        cut = end + gaps[0] if len(gaps) else end + len(window)
        if text_end <= cut:
            return int(text_end)
        if len(gaps):
            return int(cut)
        end = cut
    return len(data)


def _span_hashes(piece: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    size = 1 << max(PIECE_BYTES.bit_length(), len(piece).bit_length())
    sums = np.empty(len(piece) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _powers(base, size)[:len(piece)], out=sums[1:])
    back = _powers(pow(base, -1, 1 << 64), size)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words, by the run's first word; runs across texts are included."""
    total, length, at = None, 1, 0
    power, rest = words, n
    while rest:
        if rest & 1:
            part = power[at:]
            total = part.copy() if total is None else total[:len(part)] * np.uint64(0x9FB21C651E98DF25) + part[:len(total)]
            at += length
        rest >>= 1
        if rest:
            power = mixed(power[:-length] * np.uint64(0xD6E8FEB86659FD93) + power[length:]) if len(power) > length else power[:0]
            length *= 2
    return mixed(total) if len(total) == max(0, len(words) - n + 1) else mixed(total[:max(0, len(words) - n + 1)])


def run_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions of the words at which a run of ``n`` words fits into its own text."""
    lengths = np.maximum(np.diff(bounds) - n + 1, 0)
    return np.repeat(bounds[:-1] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
