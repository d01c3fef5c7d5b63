"""Bursts against every choice of periods, and samples against the segments that they stand for."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelmetrics import jobs
from reelmetrics.plans.bursts import popularity_bursts
from reelmetrics.plans.sampling import weighted_rating_sample
from reelmetrics.sources.tables import RatingsWarehouse

DAY = 86400


def best_sets(rows):
    """For each film the highest total score of any set of separate periods, and the expected rows of every period."""
    traffic, films = Counter(day for _, day in rows), defaultdict(Counter)
    for film, day in rows:
        films[film][day] += 1
    totals, expected = {}, {}
    for film, counts in films.items():
        days, best = sorted(counts), {}
        for end in range(len(days) + 1):
            best[end] = best.get(end - 1, 0)
            for start in range(end):
                span = sum(n for day, n in traffic.items() if days[start] <= day <= days[end - 1])
                own = counts.total() * span / len(rows)
                expected[film, days[start], days[end - 1]] = own
                score = math.log(3) * sum(counts[d] for d in days[start:end]) - 2 * own - math.log(len(traffic))
                best[end] = max(best[end], best[start] + score)
        totals[film] = best[len(days)]
    return totals, expected, films, len(traffic)


def test_bursts_have_the_highest_total_score(spark):
    rng = random.Random(5)
    rows = [(film, rng.randrange(60)) for film in range(12) for _ in range(rng.choice([1, 30, 150]))]
    rows += [(film, start + rng.randrange(4)) for film in range(8) for start in (film * 3, 30 + film * 3) for _ in range(25)]
    table = spark.createDataFrame([(film, day * DAY + rng.randrange(DAY)) for film, day in rows] + [(1, None), (99, None)], "item_id long, ts long")
    totals, expected, films, n_days = best_sets(rows)
    scores, last = Counter(), {}
    for r in sorted(popularity_bursts(table).collect()):
        first, end = ((d - dt.date(1970, 1, 1)).days for d in (r.first_day, r.last_day))
        assert first > last.get(r.item_id, -1)
        last[r.item_id] = end
        assert r.rating_rows == sum(n for day, n in films[r.item_id].items() if first <= day <= end)
        assert r.expected_rows == pytest.approx(expected[r.item_id, first, end])
        scores[r.item_id] += math.log(3) * r.rating_rows - 2 * r.expected_rows - math.log(n_days)
    assert {film: scores[film] for film in totals} == pytest.approx(totals)
    assert sum(total > 0 for total in totals.values()) >= 6
    assert popularity_bursts(table.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_weights_add_up_to_each_segment(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = RatingsWarehouse(spark, folder)
    segments = defaultdict(set)
    for r in jobs.viewer_dimension(spark, folder).collect():
        segments[r.user_id].add((r.age_band, r.gender, r.occupation))
    sizes = Counter(s for r in tables.ratings.where("rating is not null").collect() for s in segments[r.user_id])
    rows = weighted_rating_sample(tables.ratings, tables.viewers, size=7).collect()
    drawn, weights = defaultdict(set), Counter()
    for r in rows:
        segment = r.age_band, r.gender, r.occupation
        assert segment in segments[r.user_id]
        drawn[segment].add(r.seq)
        weights[segment] += r.weight
    assert {s: len(x) for s, x in drawn.items()} == {s: min(7, n) for s, n in sizes.items()}
    assert weights == pytest.approx(sizes) and len(rows) == sum(map(len, drawn.values()))
    again = weighted_rating_sample(tables.ratings.orderBy(F.rand()), tables.viewers, size=7)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert {r.seq for r in weighted_rating_sample(tables.ratings, tables.viewers, size=7, seed=2).collect()} != {r.seq for r in rows}
