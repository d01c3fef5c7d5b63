"""Periods in which a film is rated more often than its own popularity and the day's traffic explain."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.columns import utc_day
from reelmetrics.session import checkpoint_dir

FACTOR = 3.0


def best_periods(days: list[dict], share: float, entry: float, factor: float = FACTOR) -> list[tuple]:
    """The non-overlapping periods with the highest total score, as (first day, last day, rows, expected rows).

    ``days`` are the film's days in order, each with its ``rows`` and the service's rows before (``before``) and up to its end
    (``upto``); ``share`` is the film's part of all rows. A burst multiplies the film's usual rate by ``factor``, so a period
    scores ln(factor) for each row, less factor - 1 for each expected row and ``entry`` for beginning. One pass keeps the
    best total outside any burst and the best one inside.
    """
    gain = math.log(factor)
    outside, inside = (0.0, None), None
    for day in days:
        def scored(total: float, first: dict, rows: int, earlier: tuple | None, day: dict = day) -> tuple:
            expected = share * (day["upto"] - first["before"])
            return total + gain * rows - (factor - 1) * expected - entry, first, rows, earlier, total, expected

        begun = scored(outside[0], day, day["rows"], outside[1])
        if inside:
            _, first, rows, earlier, total, _ = inside
            begun = max(begun, scored(total, first, rows + day["rows"], earlier), key=lambda x: x[0])
        inside = begun
        if inside[0] > outside[0]:
            _, first, rows, earlier, _, expected = inside
            outside = inside[0], (earlier, (first["day"], day["day"], rows, expected))
    found, rest = [], outside[1]
    while rest:
        rest, period = rest
        found.append(period)
    return found[::-1]


def popularity_bursts(ratings: DataFrame) -> DataFrame:
    """Each film's bursts: item_id, first_day, last_day, rating_rows and expected_rows.

    Every ratings row with a time counts on its UTC day. Expected rows follow from the film's share of all rows and the day's
    traffic, so a busy day of the whole service makes no burst. Beginning a burst costs the logarithm of the number of
    days. Only daily counts are compared, so a film is at most one row a day, however often it is rated, and the driver
    holds one number for each day of the service.
    """
    checkpoint_dir(ratings.sparkSession)
    daily = (ratings.where(F.col("ts").isNotNull()).groupBy("item_id", F.unix_date(utc_day(F.col("ts"))).alias("day"))
             .agg(F.count(F.lit(1)).alias("rows")).checkpoint())
    traffic = sorted((r["day"], r["n"]) for r in daily.groupBy("day").agg(F.sum("rows").alias("n")).collect())
    total, entry, before, seen = sum(n for _, n in traffic), math.log(max(len(traffic), 1)), {}, 0
    for day, n in traffic:
        before[day] = seen, seen + n
        seen += n

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, days in zip(batch["item_id"].to_pylist(), batch["days"].to_pylist(), strict=True):
                for day in days:
                    day["before"], day["upto"] = before[day["day"]]
                out += [(item, *period) for period in best_periods(days, sum(d["rows"] for d in days) / total, entry)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out) if out else [()] * 5, kinds, strict=True)],
                                             ["item_id", "first", "last", "rating_rows", "expected_rows"])

    found = (daily.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct(F.col("day").cast("long").alias("day"), "rows"))).alias("days"))
             .mapInArrow(search, "item_id long, first long, last long, rating_rows long, expected_rows double"))
    return found.select("item_id", *(F.date_from_unix_date(F.col(c).cast("int")).alias(f"{c}_day") for c in ("first", "last")), "rating_rows", "expected_rows")
