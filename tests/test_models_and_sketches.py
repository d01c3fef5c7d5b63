"""Models, similarity and sketches checked against exact answers computed another way."""

import os

import duckdb
import pytest
import numpy as np
from pyspark.sql import functions as F

from reelmetrics import jobs


def _valid(data_dir):
    return duckdb.sql(
        f"select user_id, item_id, rating from '{data_dir}/ratings.parquet' where rating between 1 and 5"
    ).fetchnumpy()


def test_iterative_bias_fit_reaches_the_exact_minimiser(spark, sf0001):
    got = {(r.kind, r.id): r.bias for r in jobs.iterative_bias_fit(spark, sf0001).collect()}
    rows = _valid(sf0001)
    u, i, r = rows["user_id"], rows["item_id"], rows["rating"].astype(float)
    mu = r.mean()
    users, ui = np.unique(u, return_inverse=True)
    items, ii = np.unique(i, return_inverse=True)
    nu, ni = len(users), len(items)
    h = np.zeros((nu + ni, nu + ni))
    g = np.zeros(nu + ni)
    for a, b in ((ui, ui), (nu + ii, nu + ii), (ui, nu + ii), (nu + ii, ui)):
        np.add.at(h, (a, b), 1)
    h[np.diag_indices(nu + ni)] += 10
    np.add.at(g, ui, r - mu)
    np.add.at(g, nu + ii, r - mu)
    exact = np.linalg.solve(h, g)
    worst = max([abs(got[("user", int(k))] - exact[j]) for j, k in enumerate(users)]
                + [abs(got[("item", int(k))] - exact[nu + j]) for j, k in enumerate(items)])
    assert worst < 1e-4
    assert len(got) == nu + ni


def test_approx_distinct_raters_within_bounds(spark, sf001):
    got = {r.item_id: r.distinct_raters for r in jobs.approx_distinct_raters_by_film(spark, sf001).collect()}
    exact = dict(duckdb.sql(f"select item_id, count(distinct user_id) from '{sf001}/ratings.parquet' "
                            "group by item_id").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())


def test_activity_quantiles_rank_within_one_percent(spark, sf001):
    counts = np.sort(np.array([c for (c,) in duckdb.sql(
        f"select count(*) from '{sf001}/ratings.parquet' group by user_id").fetchall()]))
    n = len(counts)
    for row in jobs.user_activity_quantiles(spark, sf001).collect():
        positions = np.nonzero(counts == row.ratings_per_user)[0]
        target = row.percentile * n
        assert len(positions) and min(abs(p + 1 - target) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_contain_every_frequent_film(spark, sf001):
    got = {r.item_id: r.estimated_rows for r in jobs.approx_heavy_hitter_films(spark, sf001).collect()}
    rows = dict(duckdb.sql(f"select item_id, count(*) from '{sf001}/ratings.parquet' group by item_id").fetchall())
    total = sum(rows.values())
    assert {k for k, v in rows.items() if v >= 0.01 * total} <= set(got)
    assert all(rows[k] >= 0.009 * total for k in got)
    assert all(abs(got[k] - rows[k]) <= 0.001 * total for k in got)


def test_recommendations_skip_rated_films(spark, sf0001):
    recs = jobs.recommend_films(spark, sf0001)
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    assert recs.join(ratings, ["user_id", "item_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.max("rank").alias("k"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.k == r.n <= 10 for r in per_user)


def test_recommendations_shuffle_only_the_chosen_films(spark, sf0001):
    plan = jobs.recommend_films(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "similarity" not in plan and "ratings.parquet" not in plan
