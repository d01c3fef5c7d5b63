"""Operators that split hot groups give the same answer as the plain single-window form."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmetrics.operators.joins import home_column, local_joins
from reelmetrics.operators.positions import dense_positions, group_positions, order_statistics
from reelmetrics.operators.ranking import ranked_lists, top_k, top_k_per_group
from reelmetrics.operators.sessions import gap_sessions
from reelmetrics.plans import analytics, splits
from tests.frames import assert_same_rows, spark_rows


def _ratings(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/ratings.parquet")


def test_dense_positions_match_a_global_row_number(spark, sf001):
    df = _ratings(spark, sf001).select("seq", "user_id")
    ours = dense_positions(df, ["seq"], num_partitions=13, pos_col="pos", total_col="n")
    plain = df.withColumn("pos", F.row_number().over(Window.orderBy("seq")).cast("long")) \
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()).cast("long"))
    assert_same_rows(spark_rows(ours), spark_rows(plain))


def test_dense_positions_on_empty_and_single_row_input(spark):
    empty = spark.createDataFrame([], "seq bigint")
    assert dense_positions(empty, ["seq"], num_partitions=4).count() == 0
    one = spark.createDataFrame([(42,)], "seq bigint")
    assert [r.pos for r in dense_positions(one, ["seq"], num_partitions=4).collect()] == [1]


def test_group_positions_with_tiny_buckets_match_a_per_group_window(spark, sf001):
    df = _ratings(spark, sf001).select("user_id", "seq")
    ours = group_positions(df, ["user_id"], "seq", bucket_width=7, pos_col="pos")
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("user_id").orderBy("seq")).cast("long"))
    assert_same_rows(spark_rows(ours.select("user_id", "seq", "pos")), spark_rows(plain))


def _plain_sessions(df, gap):
    points = df.where(F.col("ts").isNotNull()).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id").orderBy("ts")
    prev = F.lag("ts").over(w)
    marked = points.withColumn("brk", F.when(prev.isNull() | (F.col("ts") - prev > gap), 1).otherwise(0))
    numbered = marked.withColumn("session_no", F.sum("brk").over(w).cast("int"))
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.sum("n").cast("long").alias("rating_rows"))


def test_gap_sessions_do_not_depend_on_bucket_width(spark, sf001):
    df = _ratings(spark, sf001).select("user_id", "ts")
    expected = spark_rows(_plain_sessions(df, 1800))
    for width in (300, 1800, 7 * 86400):
        got = gap_sessions(df, "user_id", "ts", 1800, bucket_seconds=width)
        assert_same_rows(spark_rows(got.select("user_id", "session_no", "session_start", "session_end",
                                               "rating_rows")), expected)


def test_gap_sessions_on_hand_made_rows(spark):
    # Made-up rater timelines around the 1800-second gap.
    rows = [(1, 100), (1, 100), (1, 1900), (1, 1901), (1, 3702), (2, None), (2, 5), (3, 86399), (3, 86400)]
    df = spark.createDataFrame(rows, "user_id bigint, ts bigint")
    got = gap_sessions(df, "user_id", "ts", 1800, bucket_seconds=60)
    assert sorted(spark_rows(got)) == [
        (1, 1, 100, 1901, 4), (1, 2, 3702, 3702, 1), (2, 1, 5, 5, 1), (3, 1, 86399, 86400, 2)]


def test_top_k_per_group_keeps_k_and_never_lengthens_on_ties(spark):
    # Made-up scores with a three-way tie.
    rows = [("a", "x", 5), ("a", "y", 5), ("a", "z", 5), ("b", "x", 1)]
    df = spark.createDataFrame(rows, "g string, label string, score int")
    got = top_k_per_group(df, ["g"], [F.desc("score"), F.asc("label")], 2)
    assert sorted(spark_rows(got.select("g", "rank", "label"))) == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]
    lists = ranked_lists(got, "g", "label")
    assert sorted(spark_rows(lists)) == [("a", ("x", "y")), ("b", ("x",))]


def test_top_k_numbers_after_the_cut(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(10)], "id int, v double")
    got = top_k(df, [F.desc("v"), F.asc("id")], 4)
    assert sorted((r.rank, r.id) for r in got.collect()) == [(1, 2), (2, 5), (3, 8), (4, 1)]


def test_holdout_cap_takes_the_first_candidates_in_line_order(spark):
    # Made-up ratings: user 1 has three rows, user 2 two, user 3 one.
    rows = [(1, 10, 3, 100, 1), (2, 10, 4, 100, 2), (1, 11, 5, 100, 3), (3, 12, 1, 100, 4),
            (2, 11, 2, 100, 5), (1, 12, 4, 100, 6)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int, ts bigint, seq bigint")
    capped = splits.holdout_split(df, start=2, stop=3, max_test=2, bucket_width=2)
    assert sorted((r.seq, r.user_pos, r.split) for r in capped.collect()) == [
        (1, 1, "base"), (2, 1, "base"), (3, 2, "test"), (4, 1, "base"), (5, 2, "test"), (6, 3, "base")]
    uncapped = splits.holdout_split(df, start=1, stop=1, max_test=0)
    assert sorted(r.seq for r in uncapped.collect() if r.split == "test") == [1, 2, 4]


def test_kfold_blocks_differ_in_size_by_at_most_one(spark, sf0001):
    folds = splits.kfold_split(_ratings(spark, sf0001), k=7)
    sizes = sorted(r["count"] for r in folds.groupBy("fold").count().collect())
    assert len(sizes) == 7 and sizes[-1] - sizes[0] <= 1


def test_user_sessions_default_matches_plain_window(spark, odd_dir):
    df = _ratings(spark, odd_dir)
    assert_same_rows(spark_rows(analytics.user_sessions(df)), spark_rows(_plain_sessions(df, 1800)))


def test_order_statistics_match_a_sort(spark, sf001):
    df = _ratings(spark, sf001).select("seq")
    ordered = sorted(r.seq for r in df.collect())
    ranks = [1, 2, 17, 12000, 12001, 30000, len(ordered) - 1, len(ordered)]
    # Few buckets and a tiny fetch size force several narrowing passes.
    got = order_statistics(df, "seq", ranks, buckets=7, collect_below=50)
    assert got == {r: ordered[r - 1] for r in ranks}


def test_order_statistics_with_gaps_and_negative_keys(spark):
    values = [-(10 ** 12), -5, 0, 3, 4, 10 ** 9, 10 ** 15 + 7]
    df = spark.createDataFrame([(v,) for v in values], "k bigint")
    got = order_statistics(df, "k", range(1, len(values) + 1), buckets=3, collect_below=2)
    assert got == {i + 1: v for i, v in enumerate(values)}


def test_change_versions_do_not_depend_on_buckets(spark):
    # Made-up attribute histories: user 1 changes twice, user 2 never, user 3 flips back.
    rows = [(1, 10, "a"), (1, 20, "a"), (1, 30, "b"), (1, 95, "b"), (1, 96, "c"),
            (2, 5, "x"), (2, 500, "x"), (3, 1, "p"), (3, 2, "q"), (3, 3, "p")]
    df = spark.createDataFrame(rows, "user_id bigint, t bigint, v string")
    from reelmetrics.operators.sessions import change_versions
    expected = [(1, 10, 1), (1, 20, 1), (1, 30, 2), (1, 95, 2), (1, 96, 3), (2, 5, 1), (2, 500, 1),
                (3, 1, 1), (3, 2, 2), (3, 3, 3)]
    for width in (1, 7, 1000):
        got = change_versions(df, "user_id", ["t"], ["v"], F.floor(F.col("t") / width))
        assert sorted((r.user_id, r.t, r.version) for r in got.collect()) == expected


def test_a_table_stays_in_its_homes_when_small_tables_join_it(spark):
    home = home_column(spark, "user_id", 7)
    pairs = spark.range(3000).selectExpr("id % 500 user_id", "id % 11 item_id").distinct().withColumn("home", home).repartition(7, "home")
    sent = pairs.select("home", "item_id").distinct().withColumn("v", F.col("item_id") * 2).repartition(7, "home")
    assert all(pairs.rdd.glom().map(len).collect())  # no task is empty
    with local_joins(spark):
        sums = pairs.join(sent.hint("shuffle_hash"), ["home", "item_id"]).groupBy("home", "user_id").agg(F.sum("v").alias("v"))
        plan = sums._jdf.queryExecution().executedPlan().toString()
        got = {r.user_id: r.v for r in sums.collect()}
    by_home = [line for line in plan.splitlines() if "Exchange hashpartitioning(home" in line]
    assert by_home and all("REPARTITION_BY_NUM" in line for line in by_home)
    assert got == {u: sum(2 * i for i in {n % 11 for n in range(u, 3000, 500)}) for u in range(500)}
