"""Reproducible train/test splits of the ratings in line order (no randomness).

* k-fold: the ratings, ordered by ``seq``, are cut into k consecutive blocks of
  (nearly) equal size; block i is fold i's test set and the rest its base set.
* hold-out: each rater's ratings numbered ``start`` to ``stop`` (in ``seq``
  order) go to the test set, up to ``max_test`` rows overall.

No step sorts the whole table: fold ends and the hold-out cap are exact
order statistics of ``seq`` found by counting passes, and per-rater positions
are numbered in bounded buckets (``reelmetrics.operators.positions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.positions import group_positions, line_positions, order_statistics
from reelmetrics.session import checkpoint_dir
from reelmetrics.sources import deliveries

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts", "seq")

# Hold-out presets: (start, stop, max_test).
HOLDOUT_PRESETS = {"ua": (1, 10, 100000), "ub": (11, 20, 100000)}


def fold_boundaries(ratings: DataFrame, k: int) -> tuple[int, list[int]]:
    """(N, last seq of folds 1..k-1): fold f ends at position ceil(f * N / k)."""
    n = ratings.count()
    ends = [-(-(f * n) // k) for f in range(1, k)]
    ends = [e for e in ends if e >= 1]
    values = order_statistics(ratings.select("seq"), "seq", ends) if ends else {}
    return n, [values[e] for e in ends]


def kfold_split(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Every ratings row with its fold 1..k: fold = floor((pos - 1) * k / N) + 1 for pos = 1..N by seq.

    Only the k - 1 seq values where folds end are needed, and those are found
    exactly by ``order_statistics``; the fold of a row is then the number of
    boundaries below its seq plus one, a projection with no shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    _, ends = fold_boundaries(ratings, k)
    fold = F.lit(1)
    for end in ends:
        fold = fold + F.when(F.col("seq") > F.lit(end), 1).otherwise(0)
    return ratings.select(*RATING_COLUMNS, fold.cast("int").alias("fold"))


def holdout_split(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 100000,
                  bucket_width: int = 1 << 20) -> DataFrame:
    """Every ratings row with its position among its rater's rows and its split.

    Candidates are rows with ``start <= user_pos <= stop``; the first
    ``max_test`` candidates by ``seq`` are 'test' (all of them when
    ``max_test <= 0``) and every other row is 'base'.
    """
    positioned = group_positions(ratings.select(*RATING_COLUMNS), ["user_id"], "seq", bucket_width,
                                 pos_col="user_pos")
    split = F.when(_is_test(positioned, start, stop, max_test), F.lit("test")).otherwise(F.lit("base"))
    return positioned.select(*RATING_COLUMNS, "user_pos", split.alias("split"))


def _is_test(positioned: DataFrame, start: int, stop: int, max_test: int) -> Column:
    """Whether a row is among the first ``max_test`` by seq with ``start <= user_pos <= stop``."""
    is_candidate = F.col("user_pos").between(start, stop)
    if max_test > 0:
        # The cap keeps candidates up to the max_test-th by seq; that seq is found
        # exactly on the candidates alone (at most stop - start + 1 per rater),
        # materialised once in the checkpoint folder.
        checkpoint_dir(positioned.sparkSession)
        candidates = positioned.where(is_candidate).select("seq").checkpoint()
        if candidates.count() > max_test:
            last = order_statistics(candidates, "seq", [max_test])[max_test]
            return is_candidate & (F.col("seq") <= F.lit(last))
    return is_candidate


def split_sets_from_files(rating_lines: DataFrame, k: int = 5) -> DataFrame:
    """Every valid delivered line with its fold and whether it is a test row of each hold-out preset.

    Lines are ordered by file name, then by line number, whenever the files
    arrived. Columns ``in_ua`` and ``in_ub`` mark the presets' test rows.
    """
    checkpoint_dir(rating_lines.sparkSession)
    parsed = deliveries.parse_rating_lines(rating_lines).checkpoint()
    n = parsed.count()
    lines = line_positions(parsed, ["file_name"], "line_no", pos_col="seq")
    positioned = group_positions(lines, ["user_id"], "seq", pos_col="user_pos").checkpoint()
    fold = F.floor((F.col("seq") - 1) * k / F.lit(max(n, 1))) + 1
    tests = [_is_test(positioned, *preset).alias(f"in_{name}") for name, preset in HOLDOUT_PRESETS.items()]
    return positioned.select("file_name", "line_no", "user_id", "item_id", "rating", "ts", fold.cast("int").alias("fold"),
                             "user_pos", *tests)


def write_split_sets(sets: DataFrame, out_dir: str, k: int = 5, fmt: str = "parquet") -> list[str]:
    """Write the sets ``u1`` to ``u<k>``, ``ua`` and ``ub`` of ``split_sets_from_files``, each as ``test`` and ``base``.

    Every set is sorted by rater, then film.
    """
    tests = {f"u{i}": F.col("fold") == i for i in range(1, k + 1)} | {name: F.col(f"in_{name}") for name in HOLDOUT_PRESETS}
    paths = []
    for name, is_test in tests.items():
        for part, rows in (("test", sets.where(is_test)), ("base", sets.where(~is_test))):
            path = f"{out_dir.rstrip('/')}/{name}/{part}"
            ordered = rows.orderBy("user_id", "item_id", "file_name", "line_no").select("user_id", "item_id", "rating", "ts")
            ordered.write.mode("overwrite").format(fmt).save(path)
            paths.append(path)
    return paths


def _sorted_for_export(df: DataFrame) -> DataFrame:
    return df.select(*RATING_COLUMNS).orderBy("user_id", "item_id", "seq")


def write_kfold_sets(folds: DataFrame, out_dir: str, k: int = 5, fmt: str = "parquet") -> list[str]:
    """Write ``<out_dir>/fold_<i>/test`` (fold i) and ``fold_<i>/base`` (other folds), sorted by rater then film.

    ``folds`` should be materialised first (``checkpoint``) so the positions
    are computed once for all 2k outputs.
    """
    paths = []
    for i in range(1, k + 1):
        for name, cond in (("test", F.col("fold") == i), ("base", F.col("fold") != i)):
            path = f"{out_dir.rstrip('/')}/fold_{i}/{name}"
            _sorted_for_export(folds.where(cond)).write.mode("overwrite").format(fmt).save(path)
            paths.append(path)
    return paths


def write_holdout_sets(split: DataFrame, out_dir: str, name: str = "ua", fmt: str = "parquet") -> list[str]:
    """Write ``<out_dir>/<name>/base`` and ``<name>/test``, each sorted by rater then film."""
    paths = []
    for part in ("base", "test"):
        path = f"{out_dir.rstrip('/')}/{name}/{part}"
        _sorted_for_export(split.where(F.col("split") == part)).write.mode("overwrite").format(fmt).save(path)
        paths.append(path)
    return paths
