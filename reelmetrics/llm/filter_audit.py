"""What each text filter of a chain really removes, in every order of the filters and for every part of a corpus.

A document's failures are a set of filters. Documents with the same set form one cell, so
a part of the corpus is no more than the counts of its cells. A walk through all sets of
active filters in Gray-code order switches one filter at a time: each cell counts the active
filters that it fails, and it joins or leaves the survivors when that count leaves or reaches
zero. The survivors of every set are stored, and each step of each order is the difference
of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import spread_join
from .storage import kept

MAX_FILTERS = 7
WHITE = r"[\x20\x09-\x0D]+"


def text_failures() -> dict[str, Column]:
    """Failure conditions on ``text``: A few words, B repetitive words, C many capitals, D markup characters."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def survivors(cells: np.ndarray) -> np.ndarray:
    """Counts that survive each set of active filters.

    ``cells`` has the axes part, failure set and measure; the result has the set of active filters
    in place of the failure set. Bit i of a set stands for filter i.
    """
    sets = np.arange(cells.shape[1])
    failed = np.zeros(len(sets), np.int64)
    alive = cells.sum(1)
    states = np.empty_like(cells)
    states[:, 0] = alive
    active = 0
    for turn in range(1, len(sets)):
        switched = turn & -turn
        active ^= switched
        hit = (sets & switched) > 0
        if active & switched:
            alive = alive - cells[:, hit & (failed == 0)].sum(1)
            failed[hit] += 1
        else:
            failed[hit] -= 1
            alive = alive + cells[:, hit & (failed == 0)].sum(1)
        states[:, active] = alive
    return states


def _steps(cells: np.ndarray, names: list[str]) -> tuple[list[str], list[int], np.ndarray]:
    """Order and step of each result row, and for each part and row: kept, removed, redundant, unique failures, other losses, Shapley sum."""
    states, every, n = survivors(cells), (1 << len(names)) - 1, len(names)
    removed_in_all = np.zeros((len(cells), n), np.int64)
    for i in range(n):
        for before in (s for s in range(every + 1) if not s >> i & 1):
            orders = factorial(before.bit_count()) * factorial(n - 1 - before.bit_count())
            removed_in_all[:, i] += orders * (states[:, before, 0] - states[:, before | 1 << i, 0])
    labels, steps, columns = [], [], []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            lost = states[:, before] - states[:, after]
            fails = states[:, 0, 0] - states[:, 1 << i, 0]
            alone = states[:, every ^ 1 << i, 0] - states[:, every, 0]
            columns.append(np.column_stack((states[:, after, 0], lost[:, 0], fails - lost[:, 0], alone, lost[:, 1:], removed_in_all[:, i])))
            labels.append("".join(names[i] for i in order))
            steps.append(step)
            before = after
    return labels, steps, np.stack(columns, 1)


def repeats_earlier(rows: DataFrame, key: str, doc_id: str = "doc_id") -> DataFrame:
    """Add ``repeats``: whether a row with a smaller ``doc_id`` has the same ``key``. A null id is neither smaller nor larger."""
    firsts = rows.groupBy(key).agg(F.min(doc_id).alias("first_"), F.count("*").alias("rows_")).where("rows_ > 1").drop("rows_")
    return (spread_join(rows, firsts, [key], doc_id, "left")
            .withColumn("repeats", F.coalesce(F.col(doc_id) > F.col("first_"), F.lit(False))).drop("first_"))


def audit_filters(rows: DataFrame, fails: dict[str, Column], losses: dict[str, Column] | None = None, part: str = "part") -> DataFrame:
    """One row for each part, order of the filters and step in that order.

    ``fails`` names at most ``MAX_FILTERS`` filters by one letter each, with the condition under which a row fails (null: it
    does not). ``losses`` are conditions to count among removed rows. Returns ``part``, ``filter_order``, ``step`` (from 1),
    ``kept`` (rows left after the step), ``removed`` (by this step), ``redundant`` (failing this filter but removed
    before), ``unique_fails`` (failing no other filter), a column for each of ``losses``, and ``shapley``, what the
    filter removes summed over all orders. A null part is a part of its own; an empty table gives no rows.
    """
    names, losses = list(fails), losses or {}
    if not 1 <= len(names) <= MAX_FILTERS or any(len(name) != 1 for name in names):
        raise ValueError(f"pass 1 to {MAX_FILTERS} filters with names of one letter")
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(fails.values())), F.lit(0))
    measures = ["rows_", *losses]
    cells = (rows.select(F.col(part).alias("part"), failed.alias("failed"), F.lit(1).alias("rows_"), *(F.when(x, 1).otherwise(0).alias(k) for k, x in losses.items()))
             .groupBy("part", "failed").agg(*(F.sum(m).cast("long").alias(m) for m in measures))
             .groupBy("part").agg(F.collect_list(F.struct("failed", *measures)).alias("cells")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                few = batch.slice(start, 64)
                found = few["cells"].flatten()
                owner = np.repeat(np.arange(few.num_rows), few["cells"].value_lengths().to_numpy())
                counts = np.zeros((few.num_rows, 1 << len(names), len(measures)), np.int64)
                counts[owner, found.field("failed").to_numpy()] = np.column_stack([found.field(m).to_numpy() for m in measures])
                orders, steps, values = _steps(counts, names)
                yield pa.RecordBatch.from_arrays([
                    few["part"].take(pa.array(np.repeat(np.arange(few.num_rows), len(steps)))),
                    pa.array(orders * few.num_rows), pa.array(steps * few.num_rows, pa.int32()),
                    *(pa.array(column) for column in values.reshape(-1, values.shape[2]).T)], names=columns)

    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    return cells.mapInArrow(walk, "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in columns[3:]))


def audit_text_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters of ``text_failures`` and E, which drops texts that a smaller ``doc_id`` has too, for each source.

    ``labels`` tells which documents are good (``quality`` = 1) and which toxic (``toxic`` = 1); several labels of one
    document count as one with their largest values. Null sources and texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    conditions = text_failures()
    rows = kept(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.md5(text).alias("digest"),
                                 *(x.alias(f"fails_{k}") for k, x in conditions.items())))
    told = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = repeats_earlier(rows, "digest").join(told, "doc_id", "left")
    return audit_filters(rows, {**{k: F.col(f"fails_{k}") for k in conditions}, "E": F.col("repeats")},
                         {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})
