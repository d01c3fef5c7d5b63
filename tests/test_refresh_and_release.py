"""Refreshed reports, published datasets, split sets from several files, and streams that share a folder."""

import os

import pytest
from pyspark.sql import functions as F

from reelmetrics.operators.joins import spread_join
from reelmetrics.operators.positions import line_positions
from reelmetrics.plans import batch, release, reports, splits
from reelmetrics.sources import text
from reelmetrics.sources.tables import RatingsWarehouse
from reelmetrics.streaming import deliveries as streams
from tests.frames import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return RatingsWarehouse(spark, odd_dir)


def test_legacy_documents_swap_their_contents(odd, scratch):
    tables = odd.ratings, odd.films, odd.genres, odd.viewers
    old, new = ({(r.collection, r.key, r.doc_no): r.labels for r in batch.report_documents(*tables, legacy=x).collect()} for x in (True, False))

    def lists(documents, collection):
        return {key: labels for (name, key, _), labels in documents.items() if name == collection}

    for a, b in (("topFilmByGender", "mostDiscussedFilmByGender"), ("topFilmByOccupation", "mostDiscussedFilmByOccupation")):
        assert lists(old, a) == lists(new, b) and lists(old, b) == lists(new, a)
    assert lists(old, "topGenresByDiscussedByOccupation") == lists(new, "topGenresByDiscussedByUser")
    assert lists(old, "topFilmByGenre") == lists(new, "topFilmByGenre")
    by_year = {}
    for r in reports.top_films_by_year_legacy(odd.ratings, odd.films).orderBy("rank").collect():
        by_year.setdefault(r.year_label, []).append(r.title)
    assert lists(old, "topFilmsByYear") == by_year
    written = batch.write_all_reports(*tables, scratch, legacy=True)
    assert len(written) == 14 and all(os.path.exists(os.path.join(p, "_SUCCESS")) for p in written)


def test_release_is_written_as_text(spark, odd, scratch):
    made = release.release_dataset(odd.ratings, odd.films, odd.viewers, least_ratings=2)
    release.write_release(made, odd.genres, odd.occupations, scratch)
    back = text.read_ratings_text(spark, f"{scratch}/ratings")
    assert_same_rows(spark_rows(back), spark_rows(made.ratings))
    info = dict(reversed(r.value.split(" ")) for r in spark.read.text(f"{scratch}/info").collect())
    assert info == {"users": str(made.viewers.count()), "items": str(made.films.count()), "ratings": str(back.count())}
    assert {r.user_id for r in made.viewers.collect()} == set(range(1, int(info["users"]) + 1))


def test_split_sets_hold_every_line_once(spark, odd, scratch):
    sets = splits.split_sets_from_files(odd.rating_lines)
    n, paths = sets.count(), splits.write_split_sets(sets, scratch)
    sizes = {os.path.relpath(p, scratch): spark.read.parquet(p).count() for p in paths}
    names = ["u1", "u2", "u3", "u4", "u5", "ua", "ub"]
    assert all(sizes[f"{name}/test"] + sizes[f"{name}/base"] == n for name in names)
    assert sum(sizes[f"u{i}/test"] for i in range(1, 6)) == n


def test_rating_files_are_numbered_in_file_order(spark, scratch):
    # Made-up files: the first is the smaller one, which Spark reads last.
    for name, first, n in (("a.txt", 1, 3), ("b.txt", 4, 5000)):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.writelines(f"{i}\t1\t3\t9\n" for i in range(first, first + n))
    rows = text.read_ratings_text(spark, scratch, with_seq=True).collect()
    assert len(rows) == 5003 and all(r.user_id == r.seq for r in rows)


def test_lines_of_one_delivery_are_numbered_in_many_blocks(spark):
    lines = spark.range(2000).select(F.lit(5).alias("at"), F.concat(F.lit("f"), F.col("id") % 3).alias("file"), F.col("id").alias("line"))
    got = line_positions(lines, ["at", "file"], "line", lines_per_block=100).orderBy("file", "line").collect()
    assert [r.pos for r in got] == list(range(1, 2001))


def test_spread_join_never_broadcasts_the_copies(spark):
    large = spark.range(100).select(F.col("id").alias("film"), F.col("id").alias("user"))
    small = spark.range(10).withColumnRenamed("id", "film")
    for how in ("inner", "left"):
        plan = spread_join(large, small, ["film"], "user", how)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_spread_join_equals_a_plain_join(spark):
    large = spark.range(500).select((F.col("id") % 7 % 3).alias("film"), F.col("id").alias("user"))
    small = spark.createDataFrame([(0, "a"), (1, "b")], "film long, name string")
    for how in ("inner", "left"):
        assert_same_rows(spark_rows(spread_join(large, small, ["film"], "user", how)), spark_rows(large.join(small, "film", how)))


def test_a_stream_with_a_new_checkpoint_is_refused(spark, odd_dir, scratch):
    def run(checkpoint):
        stream = streams.line_stream(spark, odd_dir, "rating_lines.parquet")
        streams.run_stream(stream, streams.rating_ingest_handler(f"{scratch}/out"), f"{scratch}/{checkpoint}").awaitTermination()

    run("first")
    n = streams.ingested_ratings(spark, f"{scratch}/out").count()
    run("first")
    with pytest.raises(Exception, match="another checkpoint"):
        run("second")
    assert streams.ingested_ratings(spark, f"{scratch}/out").count() == n > 0


def test_state_before_the_first_delivery_is_that_of_the_tables(spark, odd, scratch):
    streams.film_upserts_handler(scratch, odd.films, odd.genres)
    assert_same_rows(spark_rows(streams.current_catalog(spark, scratch)), spark_rows(odd.films.distinct()))
    streams.top_films_handler(scratch, odd.ratings, odd.films)
    assert_same_rows(spark_rows(streams.published_top_films(spark, scratch)), spark_rows(reports.top_films(odd.ratings, odd.films)))
