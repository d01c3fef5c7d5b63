"""Writers: document collections, text lines, split sets, idempotent delivery merges, text round trips."""

import json
import os

from pyspark.sql import functions as F

from reelmetrics import jobs
from reelmetrics.plans import batch, splits
from reelmetrics.sources import text
from reelmetrics.sources.tables import RatingsWarehouse
from tests.frames import assert_same_rows, spark_rows


def _json_docs(folder):
    docs = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                docs.extend(json.loads(line) for line in fh if line.strip())
    return docs


def test_all_reports_write_thirteen_collections_once(spark, sf0001, scratch):
    w = RatingsWarehouse(spark, sf0001)
    out = os.path.join(scratch, "reports")
    for _ in range(2):  # a rerun replaces each collection instead of adding to it
        paths = batch.write_all_reports(w.ratings, w.films, w.genres, w.viewers, out)
    assert len(paths) == 13
    docs = batch.report_documents(w.ratings, w.films, w.genres, w.viewers)
    for spec in batch.REPORTS:
        written = _json_docs(os.path.join(out, spec.collection))
        expected = docs.where(F.col("collection") == spec.collection)
        assert len(written) == expected.count(), spec.collection
        assert all(set(d) <= {spec.key_field, spec.values_field} for d in written), spec.collection
    top = _json_docs(os.path.join(out, "totalTopFilm"))
    ratings = [d["rating"] for d in top]
    assert ratings == sorted(ratings, reverse=True)


def test_all_reports_equal_the_individual_reports(spark, sf0001):
    combined = spark_rows(jobs.all_reports(spark, sf0001))
    for spec in batch.REPORTS:
        single = getattr(jobs, spec.name)(spark, sf0001)
        key = F.col(spec.group).cast("string") if spec.group else F.lit(None).cast("string")
        expected = spark_rows(single.select(key, "rank", spec.label))
        got = [r[1:] for r in combined if r[0] == spec.name]
        assert_same_rows(got, expected)


def test_kfold_sets_are_sorted_disjoint_and_cover_the_input(spark, sf0001, scratch):
    ratings = RatingsWarehouse(spark, sf0001).ratings
    folds = splits.kfold_split(ratings, k=5).checkpoint()
    out = os.path.join(scratch, "folds")
    splits.write_kfold_sets(folds, out, k=5)
    total = ratings.count()
    for i in range(1, 6):
        test = spark.read.parquet(f"{out}/fold_{i}/test")
        base = spark.read.parquet(f"{out}/fold_{i}/base")
        assert test.count() + base.count() == total
        assert test.join(base, "seq").count() == 0
        keys = [(r.user_id, r.item_id) for r in test.collect()]
        assert keys == sorted(keys)


def test_holdout_sets_are_written_sorted(spark, sf0001, scratch):
    ratings = RatingsWarehouse(spark, sf0001).ratings
    split = splits.holdout_split(ratings, *splits.HOLDOUT_PRESETS["ub"])
    out = os.path.join(scratch, "holdout")
    splits.write_holdout_sets(split, out, "ub")
    test = spark.read.parquet(f"{out}/ub/test")
    assert test.count() == split.where(F.col("split") == "test").count()
    keys = [(r.user_id, r.item_id) for r in test.collect()]
    assert keys == sorted(keys)


def test_text_layouts_round_trip(spark, sf0001, scratch):
    w = RatingsWarehouse(spark, sf0001)
    ratings = w.ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    text.write_ratings_text(ratings, f"{scratch}/ratings_text")
    back = text.read_ratings_text(spark, f"{scratch}/ratings_text")
    assert_same_rows(spark_rows(back), spark_rows(ratings.select("user_id", "item_id", "rating", "ts")))
    films = w.films.where(F.size("flags") == 19).na.fill("", ["title", "release_date", "video_release_date", "url"])
    text.write_films_text(films, f"{scratch}/films_text")
    assert_same_rows(spark_rows(text.read_films_text(spark, f"{scratch}/films_text")), spark_rows(films.distinct()))
    viewers = w.viewers.where(F.col("age").isNotNull()).na.fill("", ["gender", "occupation", "zip_code"])
    text.write_viewers_text(viewers, f"{scratch}/viewers_text")
    assert_same_rows(spark_rows(text.read_viewers_text(spark, f"{scratch}/viewers_text")), spark_rows(viewers))


def test_clean_and_quarantined_tables_hold_every_row_once(spark, sf0001, scratch):
    from reelmetrics.plans import quality
    w = RatingsWarehouse(spark, sf0001)
    clean, held = quality.write_ratings_split(w.ratings, w.films, w.viewers, f"{scratch}/clean", f"{scratch}/held")
    clean_df, held_df = spark.read.parquet(clean), spark.read.parquet(held)
    assert clean_df.count() + held_df.count() == w.ratings.count()
    assert_same_rows(spark_rows(held_df), spark_rows(jobs.quarantine_ratings(spark, sf0001)))
    back = clean_df.unionByName(held_df.drop("reasons"))
    assert_same_rows(spark_rows(back), spark_rows(w.ratings))


def test_a_delivery_merged_twice_into_item_stats_changes_nothing(spark, sf0001, scratch):
    from reelmetrics.streaming.deliveries import apply_delivery_to_item_stats
    w = RatingsWarehouse(spark, sf0001)
    out = f"{scratch}/stats"
    first_half = w.rating_lines.where("line_no % 2 = 1")
    apply_delivery_to_item_stats(spark, out, w.ratings, first_half)
    once = apply_delivery_to_item_stats(spark, out, w.ratings, w.rating_lines)
    twice = apply_delivery_to_item_stats(spark, out, w.ratings, w.rating_lines)
    expected = spark_rows(jobs.incremental_item_stats(spark, sf0001))
    assert_same_rows(spark_rows(once.select("item_id", "rating_sum", "rating_count", "avg_rating")), expected)
    assert_same_rows(spark_rows(twice.select("item_id", "rating_sum", "rating_count", "avg_rating")), expected)
