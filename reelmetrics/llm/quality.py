"""A quality classifier trained by two views of a document that teach each other.

One view is the text: which words it has, and how they are written. The other is the page's
metadata: source, language and size. Both start from labelled documents. In every round each
view labels all documents that it is sure about. Spark counts their features, and the other view
learns from the counts which of its features tell good documents from bad ones. At last a logistic regression on labelled documents that neither view has seen calibrates the
two scores and joins them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import flat, lists, slices
from .words import LETTERS, mixed, text_bytes, word_hashes

FEATURES = 1 << 18
STYLES = 5 * 16
MAX_LABELLED = 20_000
FIT_ROWS = 4_000
ROUNDS = 3
SURE = 0.97


def _ranks(share: np.ndarray) -> np.ndarray:
    return np.minimum((np.sqrt(np.clip(share, 0, 1)) * 16).astype(np.int64), 15)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of each text, with bounds: its distinct words, hashed, and five measures of its style in 16 steps each."""
    (words,), bounds = word_hashes(column, lower=True, inside=LETTERS)
    data, ends = text_bytes(column)
    n_bytes, n = np.maximum(np.diff(ends), 1), np.maximum(np.diff(bounds), 1)

    def share(found: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(found)))[ends]) / n_bytes

    upper = share((data >= 65) & (data <= 90))
    marks = share(((data > 32) & (data < 48)) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 127)))
    digits = share((data >= 48) & (data <= 57))
    distinct = [np.unique(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    count = np.array([len(x) for x in distinct], np.int64)
    styles = np.stack([_ranks(x) + 16 * i for i, x in enumerate((upper, marks, digits, count / n, np.log2(n + 1) / 24))], 1) if len(n) else np.empty((0, 5), np.int64)
    parts = [np.concatenate((s, STYLES + (mixed(w) % np.uint64(FEATURES - STYLES)).astype(np.int64))) for s, w in zip(styles, distinct, strict=True)]
    return np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int32), np.cumsum([0, *map(len, parts)])


def page_features() -> Column:
    """Hashed source, language and their pair, and the size in steps of a factor of two, as an array of integers."""
    def hashed(*columns: Column | str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(FEATURES)).cast("int")

    size = F.floor(F.log2(F.length(F.coalesce("text", F.lit(""))) + 1))
    return F.array(hashed(F.lit("source"), "source"), hashed(F.lit("lang"), "lang"), hashed(F.lit("both"), "source", "lang"), hashed(F.lit("size"), size))


def margins(weights: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each row's summed weights, the last weight being added to every row."""
    sums = np.concatenate(([0.0], np.cumsum(weights[features])))
    return np.diff(sums[bounds]) + weights[-1]


def _counted(features: np.ndarray, n: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How many bad (first row) and good rows have each feature, with the numbers of rows at the end."""
    return np.stack([np.append(np.bincount(features, np.repeat(told, n), FEATURES), told.sum()) for told in (1.0 - labels, labels)])


def _leanings(counts: np.ndarray) -> np.ndarray:
    """How much more often each feature occurs in good than in bad rows, as a log ratio less two standard errors, or 0."""
    share = max(counts[1, -1] / counts[:, -1].sum(), 1e-9)
    bad, good = counts[:, :-1]
    ratio = np.log((good + share) / share) - np.log((bad + 1 - share + 1e-9) / (1 - share + 1e-9))
    return np.sign(ratio) * np.maximum(np.abs(ratio) - 2 * np.sqrt(1 / (good + 1) + 1 / (bad + 1)), 0)


def fitted(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, taught: np.ndarray | None = None,
           steps: int = 60, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on features that are present or absent.

    Features are scaled by how clearly they lean to one label, so that a few telling words outweigh many
    that are rare by chance. ``taught`` are counts of documents that the other view has labelled; together they weigh
    as much as the labelled rows at most. Both labels weigh the same in total. Each step of Adam uses all rows.
    """
    counts = _counted(features, np.diff(bounds), labels)
    if taught is not None:
        counts = counts + taught * min(1.0, len(labels) / max(taught[:, -1].sum(), 1.0))
    leanings = _leanings(counts)
    # A feature that leans to neither label keeps the weight 0, so only the others are fitted.
    telling = np.flatnonzero(leanings)
    used = leanings[features] != 0
    bounds = np.concatenate(([0], np.cumsum(used)))[bounds]
    features, n = np.searchsorted(telling, features[used]), np.diff(bounds)
    scale = np.append(leanings[telling], 1.0)
    weights, mean, square = np.zeros((3, len(scale)))
    share = min(max(labels.mean(), 1e-9), 1 - 1e-9)
    weigh = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    for step in range(1, steps + 1):
        slope, scaled = decay * weights, weights * scale
        for first in range(0, len(labels), FIT_ROWS):
            some = slice(first, first + FIT_ROWS)
            ends = bounds[first:first + FIT_ROWS + 1]
            part = features[ends[0]:ends[-1]]
            error = weigh[some] * (1 / (1 + np.exp(-np.clip(margins(scaled, part, ends - ends[0]), -30, 30))) - labels[some])
            slope += np.append(np.bincount(part, np.repeat(error, n[some]), len(telling)), error.sum()) * scale
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    result = np.zeros(FEATURES + 1)
    result[np.append(telling, FEATURES)] = weights * scale
    return result


def _rows(features: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = np.diff(bounds)[rows]
    ends = np.concatenate(([0], np.cumsum(n)))
    return features[np.repeat(bounds[rows] - ends[:-1], n) + np.arange(ends[-1])], ends


def joined(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Offset and weights of the views' scores, by Newton steps of a damped logistic regression."""
    spread = np.abs(scores).mean(0).max() + 1e-9
    x, w = np.column_stack((np.ones(len(scores)), scores / spread)), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), x.T @ (labels - p) - w)
    return w / np.array([1.0, spread, spread])


def co_trained(views: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
               exchange: Callable[[list[np.ndarray]], list[np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of both views, and how to join their scores.

    ``exchange`` takes the weights of both views and returns for each the feature counts of the documents that
    the other one is sure about.
    """
    rows = np.arange(len(labels))
    held, learnt = rows[::5], rows[rows % 5 > 0]
    taught: list[np.ndarray | None] = [None, None]
    for turn in range(ROUNDS):
        weights = [fitted(*_rows(*view, learnt), labels[learnt], counts) for view, counts in zip(views, taught, strict=True)]
        if turn < ROUNDS - 1:
            taught = exchange(weights)
    scores = np.stack([margins(w, *_rows(*view, held)) for w, view in zip(weights, views, strict=True)], 1)
    return weights, joined(scores, labels[held])


def sure_counts(pages: DataFrame, weights: list[np.ndarray]) -> list[np.ndarray]:
    """For each view, how many bad and good documents have each feature, as labelled by the other view where it is sure."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2, FEATURES + 1))
        for batch in slices(batches):
            views = text_features(batch["text"]), (batch["page"].flatten().to_numpy(), np.arange(batch.num_rows + 1) * 4)
            for own, other in ((0, 1), (1, 0)):
                p = 1 / (1 + np.exp(-np.clip(margins(shared.value[own], *views[own]), -30, 30)))
                sure = np.flatnonzero(np.maximum(p, 1 - p) >= SURE)
                features, ends = _rows(*views[other], sure)
                totals[other] += _counted(features, np.diff(ends), (p[sure] > 0.5).astype(float))
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "n"])

    found = pages.mapInArrow(count, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    totals = np.zeros(4 * (FEATURES + 1))
    totals[found["place"].to_numpy()] = found["n"].to_numpy()
    return list(totals.reshape(2, 2, FEATURES + 1))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["good"], lists(*text_features(batch["text"])), batch["page"]], ["doc_id", "good", "words", "page"])


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents, and say which to keep.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1) for some documents; good documents have
    quality and are not toxic. The views are fitted to at most ``MAX_LABELLED`` labelled documents, chosen by a hash of
    their id, and teach each other over all documents. Returns ``doc_id``, ``text_score`` and ``page_score`` (log
    odds of each view), ``score`` (the joined probability of being good) and ``keep``. Labels with a null
    are ignored; without labels of both kinds every document has the score 0.5 and is kept.
    """
    spark = documents.sparkSession
    pages = documents.select("doc_id", "text", page_features().alias("page"))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    order = F.xxhash64("doc_id")
    told = labels.where(good.isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", good.cast("int").alias("good"))
    sample = told.orderBy(order, "doc_id").limit(MAX_LABELLED)
    rows = (pages.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "page", "good")
            .mapInArrow(_featured, "doc_id long, good int, words binary, page array<int>").toArrow())
    rows = rows.sort_by("doc_id").combine_chunks()
    kinds = rows["good"].to_numpy().astype(float)
    fit = None
    if {0.0, 1.0} <= set(kinds):
        words = flat(rows["words"].combine_chunks(), np.int32)
        page = rows["page"].combine_chunks().flatten().to_numpy(), np.arange(len(rows) + 1) * 4
        fit = co_trained([words, page], kinds, lambda weights: sure_counts(pages, weights))
    shared = spark.sparkContext.broadcast(fit)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, page, odds = np.zeros((3, batch.num_rows))
            if shared.value:
                (by_text, by_page), join = shared.value
                text = margins(by_text, *text_features(batch["text"]))
                page = margins(by_page, batch["page"].flatten().to_numpy(), np.arange(batch.num_rows + 1) * 4)
                odds = np.clip(join[0] + join[1] * text + join[2] * page, -30, 30)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(text), pa.array(page), pa.array(1 / (1 + np.exp(-odds)))],
                                             ["doc_id", "text_score", "page_score", "score"])

    return pages.mapInArrow(score, "doc_id long, text_score double, page_score double, score double").withColumn("keep", F.col("score") >= 0.5)
