"""Short fingerprints of texts whose likeness estimates how many word shingles the texts share.

Each shingle is hashed once. The high bits of a hash choose its bin, and a bin keeps its
smallest hash. An empty bin borrows from the first bin with a value in a random order of its own, so
that two texts borrow alike, and hashes what it borrowed anew. Only the lowest bits of each bin are stored, sixteen bins to an
integer; since unlike bins agree in those bits now and then, likeness corrects for that.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
BIN_BITS, LOW_BITS = 8, 4
BINS = 1 << BIN_BITS
PROBES = 16
REST = 1 << (63 - BIN_BITS)


def _held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _orders() -> Column:
    """For each bin an odd factor, its inverse and a shift, which put all bins in an order of its own."""
    rng = np.random.default_rng(13)
    drawn = zip(rng.integers(0, BINS // 2, BINS).tolist(), rng.integers(0, BINS, BINS).tolist(), strict=True)
    return F.array(*(F.struct(F.lit(i).alias("bin"), F.lit(2 * half + 1).alias("factor"), F.lit(pow(2 * half + 1, -1, BINS)).alias("inverse"),
                              F.lit(shift).alias("shift")) for i, (half, shift) in enumerate(drawn)))


def _bin(value: Column) -> Column:
    """The bin of a hash; bins grow with the hash, also where it is negative."""
    return F.shiftright(value, 64 - BIN_BITS).cast("int") + BINS // 2


def _low(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << LOW_BITS) - 1))


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin that has any, in the order of bins."""
    return _held(F.sort_array(hashes), lambda s: F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))


def _spread(found: Column) -> Column:
    """The hash of every bin, null where it is empty."""
    def with_gap(x: Column, i: Column) -> Column:
        following = F.coalesce(_bin(F.get(found, i + 1)), F.lit(BINS))
        return F.concat(F.array(x), F.array_repeat(F.lit(None).cast("long"), following - _bin(x) - 1))

    return F.concat(F.array_repeat(F.lit(None).cast("long"), _bin(F.get(found, F.lit(0)))), F.flatten(F.transform(found, with_gap)))


def _filled(found: Column) -> Column:
    """The low bits of every bin, empty ones filled from the first other bin in their order."""
    def borrowed(bins: Column, order: Column) -> Column:
        probes = [F.get(bins, F.pmod((F.lit(turn) - order["shift"]) * order["inverse"], F.lit(BINS))) for turn in range(PROBES)]
        # A bin's place in the order and the rest of its hash in one integer, whose smallest value is quickly found.
        placed = F.transform(found, lambda x: F.pmod(_bin(x) * order["factor"] + order["shift"], F.lit(BINS)).cast("long") * REST + x.bitwiseAND(F.lit(REST - 1)))
        return F.xxhash64(F.coalesce(*probes, F.array_min(placed)).bitwiseAND(F.lit(REST - 1)), order["bin"])

    return _held(_spread(found), lambda bins: F.zip_with(bins, _orders(), lambda x, order: _low(F.when(x.isNotNull(), x).otherwise(borrowed(bins, order)))))


def fingerprint(text: Column | str, size: int = 5) -> Column:
    """Sixteen packed integers for the set of ``size``-word shingles of ``text``; an empty array if it has no words.

    A text of fewer words has one shingle, all its words. Null counts as empty. Texts with the same words in the same order
    have the same fingerprint.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")
    hashes = _held(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0))), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size)))))
    per_integer = 64 // LOW_BITS

    def packed(bins: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(per_integer)), lambda i: F.aggregate(
            F.slice(bins, i, per_integer), F.lit(0).cast("long"), lambda all_, x: F.shiftleft(all_, LOW_BITS).bitwiseOR(x)))

    made = _held(_smallest(hashes), lambda found: _held(_filled(found), packed))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), made).otherwise(F.array().cast("array<long>"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The estimated Jaccard similarity, from 0 to 1, of the shingles behind two fingerprints.

    Two texts without words are alike (1), one without words is unlike any other (0).
    """
    ones = F.lit(int("1" * (64 // LOW_BITS), 16))

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        marks = bits
        for shift in range(1, LOW_BITS):
            marks = marks.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(marks.bitwiseAND(ones))

    equal = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, x: n + x) / BINS
    chance = 1 / (1 << LOW_BITS)
    none_a, none_b = F.size(a) == 0, F.size(b) == 0
    return F.when(none_a | none_b, (none_a & none_b).cast("double")).otherwise(F.greatest((equal - chance) / (1 - chance), F.lit(0.0)))


def as_text(packed: Column | str) -> Column:
    """A fingerprint as hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")
