"""Reports with attributes at rating time, and recommendations for held-out ratings, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelmetrics import jobs
from reelmetrics.functions.columns import age_band
from reelmetrics.plans.past_attributes import as_of
from reelmetrics.plans.recommendations import (
    TasteModel, _judged, _split, evaluate_recommendations, fit_plain_model, fit_taste_model, recommendation_quality,
)
from reelmetrics.sources.tables import RatingsWarehouse


def moment(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def test_as_of_takes_the_version_that_was_valid(spark):
    versions = spark.createDataFrame([(1, "a", moment(100), moment(200)), (1, "b", moment(200), moment(200)), (1, "c", moment(200), None),
                                      (2, "d", moment(150), moment(90_000_000)), (3, "e", moment(90_000_000), None)],
                                     "user_id long, name string, valid_from timestamp, valid_to timestamp")
    times = {(1, 99): None, (1, 100): "a", (1, 199): "a", (1, 200): "c", (1, 80_000_000): "c", (2, 149): None, (2, 70_000_000): "d", (3, 70_000_000): None, (4, 1): None}
    events = spark.createDataFrame([*times, (1, None)], "user_id long, ts long")
    for span in (50, 86400, 10**9):
        got = {(r.user_id, r.ts): r.version and r.version.name for r in as_of(events, versions, "user_id", "ts", span).collect()}
        assert got == {**times, (1, None): None}
    assert {r.version for r in as_of(events, versions.limit(0), "user_id", "ts").collect()} == {None}
    assert as_of(events.limit(0), versions, "user_id", "ts").collect() == []


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_reports_by_attributes_at_rating_time(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = RatingsWarehouse(spark, folder)
    history, registered, ratings = defaultdict(list), defaultdict(set), jobs.merge_new_ratings(spark, folder).collect()
    for r in jobs.viewer_change_history(spark, folder).withColumn("start", F.unix_micros("valid_from")).withColumn("end", F.unix_micros("valid_to")).collect():
        history[r.user_id].append(r)
    for r in tables.viewers.distinct().collect():
        registered[r.user_id].add(r)
    band = {None: None, **{r.id: r.band for r in spark.range(1000).select("id", age_band(F.col("id").cast("int")).alias("band")).collect()}}
    titles = {r.item_id: r.title for r in jobs.film_dimension(spark, folder).collect()}
    genres = defaultdict(list)
    for r in jobs.film_genres(spark, folder).collect():
        genres[r.item_id].append(r.genre)
    films, tagged = defaultdict(list), defaultdict(list)
    for r in ratings:
        if r.rating is None or r.ts is None or r.item_id not in titles:
            continue
        then = [v for v in history[r.user_id] if v.start <= r.ts * 10**6 and (v.end is None or r.ts * 10**6 < v.end)] or registered[r.user_id]
        for v in then:
            for kind, value in (("age", band[v.age]), ("gender", v.gender or ""), ("occupation", v.occupation or "")):
                if value is not None:
                    films[kind, value, titles[r.item_id]].append(r.rating)
                    for genre in genres[r.item_id]:
                        tagged[kind, value, genre].append(r.rating)
    want = set()
    for name, kind, totals, by_mean in (
            ("top_films_by_age", "age", films, True), ("top_films_by_gender", "gender", films, True), ("top_films_by_occupation", "occupation", films, True),
            ("most_discussed_films_by_gender", "gender", films, False), ("most_discussed_films_by_occupation", "occupation", films, False),
            ("most_discussed_genres_by_gender", "gender", tagged, False), ("most_discussed_genres_by_occupation", "occupation", tagged, False)):
        groups = defaultdict(list)
        for (own, value, label), stars in totals.items():
            if own == kind:
                groups[value].append((-(sum(stars) / len(stars) if by_mean else len(stars)), label.encode()))
        want.update((name, value, rank, label.decode()) for value, rows in groups.items() for rank, (_, label) in enumerate(sorted(rows)[:5], 1))
    got = [tuple(r) for r in jobs.reports_by_attributes_at_rating_time(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {r[0] for r in got} >= {"top_films_by_age", "most_discussed_genres_by_occupation"}


def test_the_plain_list_takes_the_most_rated_candidates(spark, sf0001):
    tables = RatingsWarehouse(spark, sf0001)
    rows = defaultdict(list)
    for r in tables.ratings.orderBy("seq").collect():
        rows[r.user_id].append(r.item_id)
    catalogue = {r.item_id for r in tables.films.select("item_id").collect()}
    counts = Counter(item for items in rows.values() for item in items[10:] if item in catalogue)
    ranked = sorted(counts, key=lambda item: (-counts[item], item))
    want = {(user, rank, item, item in items[:10]) for user, items in rows.items()
            for rank, item in enumerate([i for i in ranked if i not in items[10:]][:10], 1)}
    base, test = _split(tables.ratings)
    got = [tuple(r) for r in _judged(fit_plain_model(base, tables.films), base, test, 10).collect()]
    assert len(got) == len(want) and set(got) == want


def made_up_tastes(spark):
    """Invented raters who only rate films of one genre, 40 films a genre; film 0 is in no catalogue."""
    films = [(1 + g * 40 + i, ["1" if x == g else "0" for x in range(19)]) for g in range(3) for i in range(40)]
    rows = [(user, 1 + (user % 3) * 40 + (user * 7 + step * 3) % 40, n) for n, (user, step) in enumerate((u, s) for u in range(90) for s in range(25))]
    rows += [(500, 0, 10_000), (500, 1, 10_001)]
    return (spark.createDataFrame([(u, i, 3, 0, n) for u, i, n in rows], "user_id long, item_id long, rating int, ts long, seq long"),
            spark.createDataFrame(films, "item_id long, flags array<string>"))


def test_tastes_are_learnt_saved_and_reloaded(spark, scratch):
    ratings, films = made_up_tastes(spark)
    got = evaluate_recommendations(ratings, films, model_dir=f"{scratch}/model").collect()
    assert all((r.item_id - 1) // 40 == r.user_id % 3 for r in got if r.user_id < 500)
    assert Counter(r.user_id for r in got) == {**dict.fromkeys(range(90), 10), 500: 10}
    base, test = _split(ratings)
    again = _judged(TasteModel.load(spark, f"{scratch}/model"), base, test, 10).collect()
    assert sorted(again) == sorted(got)
    quality = {r.model: r for r in recommendation_quality(ratings, films).collect()}
    assert quality["taste"].hits == sum(r.hit for r in got) > quality["plain"].hits
    assert quality["taste"].per_recommended == quality["taste"].hits / len(got)


def test_models_of_empty_tables(spark):
    ratings, films = made_up_tastes(spark)
    assert evaluate_recommendations(ratings.limit(0), films).collect() == []
    assert fit_taste_model(ratings.select("user_id", "item_id").limit(0), films).lists.collect() == []
