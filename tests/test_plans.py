"""Physical plans: per-group top-k is limited before the shuffle, scans read only the
columns a query uses, and no plan falls back to Python rows or pair-everything joins."""

import re

import pytest
from pyspark.sql import functions as F

from reelmetrics import jobs
from reelmetrics.operators.ranking import spread_rows
from reelmetrics.plans.reports import last_genres_by_user, top_films_by_occupation
from reelmetrics.plans.sampling import weighted_rating_sample

TOP_K_REPORTS = ["top_films_by_genre", "top_genres_by_user", "top_films_by_age", "top_films_by_gender",
                 "most_discussed_films_by_occupation", "top_films_by_year_genre",
                 "most_discussed_genres_by_gender", "top_films_by_year", "last_genres_by_user"]


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TOP_K_REPORTS)
def test_top_k_is_limited_on_both_sides_of_the_shuffle(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


@pytest.mark.parametrize("name", TOP_K_REPORTS + ["all_reports", "quarantine_ratings", "user_sessions",
                                                  "holdout_split", "validate_ratings", "parse_rating_lines"])
def test_no_python_rows_or_nested_loop_joins(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.top_films(spark, sf001))
    schemas = re.findall(r"ratings\.parquet\].*?ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<item_id:bigint,rating:int>" for s in schemas)
    assert "PushedFilters: [IsNotNull(rating)" in plan


def test_quarantine_never_broadcasts_the_copied_catalogue(spark, sf001):
    plan = jobs.quarantine_ratings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_copy" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_quarantine_broadcasts_nothing_that_grows_with_the_ratings(spark, sf001):
    plan = _plan(jobs.quarantine_ratings(spark, sf001))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_top_k_of_large_tables_sorts_in_many_small_tasks(spark, sf0001):
    films, genres, viewers = (jobs.RatingsWarehouse(spark, sf0001).table(name) for name in ("films", "genres", "viewers"))
    n = F.col("id")
    ratings = spark.range(1 << 20).select(n.alias("user_id"), (n % 9).alias("item_id"), F.lit(3).alias("rating"), n.alias("ts"), n.alias("seq"))
    for df in (last_genres_by_user(ratings, films, genres), weighted_rating_sample(ratings, viewers)):
        assert "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_last_genres_of_many_raters_are_ranked_in_many_small_tasks(spark, sf0001):
    films, genres = (jobs.RatingsWarehouse(spark, sf0001).table(name) for name in ("films", "genres"))
    n = F.col("id")
    ratings = spark.range(1 << 20).select((n % 3).alias("user_id"), (n % 9 + 1).alias("item_id"), F.lit(3).alias("rating"), n.alias("ts"), n.alias("seq"))
    newest = last_genres_by_user(ratings, films, genres)
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\w+, \d+\), ENSURE_REQUIREMENTS", plan)
    few = last_genres_by_user(ratings.where(F.col("ts") > (1 << 20) - 100), films, genres)
    assert newest.count() == 9 and sorted(newest.collect()) == sorted(few.collect())


def test_many_titles_are_added_up_in_many_small_tasks(spark, sf0001):
    films, viewers = (jobs.RatingsWarehouse(spark, sf0001).table(name) for name in ("films", "viewers"))
    n = F.col("id")
    # Every 350 ratings repeat the same raters, films and stars, so the means are the same for any number of repeats.
    many, few = (top_films_by_occupation(spark.range(350 * repeats).select(
        (n % 50 + 1).alias("user_id"), (n % 7 + 1).alias("item_id"), (n % 5 + 1).cast("int").alias("rating")), films, viewers) for repeats in (1500, 1))
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(occupation#\w+, title#\w+, \d+\), ENSURE_REQUIREMENTS", plan)
    rows = [sorted(df.select("occupation", "rank", "title", "avg_rating").collect()) for df in (many, few)]
    assert rows[0] and rows[0] == rows[1]


def test_report_documents_are_put_together_where_their_entries_were_ranked(spark, sf0001):
    entries, documents = (getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
                          for name in ("all_reports", "report_documents"))
    assert documents.count("Exchange hashpartitioning") == entries.count("Exchange hashpartitioning")


def test_spread_rows_grows_the_tasks_with_the_table(spark):
    rows = spark.range(1000)
    assert spread_rows(rows, 1000, ["id"], rows_per_task=10).rdd.getNumPartitions() >= 100
    assert spread_rows(rows, 1000, ["id"]) is rows


def test_refreshed_reports_read_merged_tables(spark, sf0001):
    files = jobs.refresh_reports(spark, sf0001).inputFiles()
    assert files and not [f for f in files if "_lines" in f]
