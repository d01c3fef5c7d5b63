"""Descriptive statistics over ratings: per film, per rater, per genre, per month, per segment.

Every query aggregates with sums and counts that Spark combines map-side, and
attaches dimensions only after the rows have been reduced to one per
(key, film) or (key, rater).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.columns import utc_day, utc_month, utc_year
from reelmetrics.operators.positions import bucketed_positions
from reelmetrics.operators.sessions import gap_sessions, session_numbers
from reelmetrics.operators.stats import mean, rating_stats, roll_up_stats
from reelmetrics.plans.inputs import explode_genres, film_catalog, rating_rows, viewer_rows


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """rating_sum, rating_count and avg_rating for every rated film id (catalogued or not)."""
    return rating_stats(rating_rows(ratings).select("item_id", "rating"), ["item_id"])


def genre_rating_stats(ratings: DataFrame, films: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: rating rows, their mean, and how many rated films contributed."""
    per_film = rating_stats(rating_rows(ratings).select("item_id", "rating"), ["item_id"])
    tagged = explode_genres(per_film.join(film_catalog(films, genres).select("item_id", "genre_entries"),
                                          "item_id"))
    return (tagged.groupBy("genre")
            .agg(F.sum("rating_count").cast("long").alias("rating_count"),
                 F.sum("rating_sum").cast("long").alias("_sum"),
                 F.count(F.lit(1)).alias("film_count"))
            .select("genre", "rating_count", mean(F.col("_sum"), F.col("rating_count")).alias("avg_rating"),
                    "film_count"))


def monthly_film_popularity(ratings: DataFrame) -> DataFrame:
    """Rating rows and mean per film and UTC calendar month ('yyyy-MM')."""
    rows = (rating_rows(ratings).where(F.col("ts").isNotNull())
            .select("item_id", "rating", utc_month(F.col("ts")).alias("month")))
    return rating_stats(rows, ["item_id", "month"]).select("item_id", "month", "rating_count", "avg_rating")


def genre_monthly_trend(ratings: DataFrame, films: DataFrame, genres: DataFrame) -> DataFrame:
    """Rating rows and mean per genre and UTC month; a rating counts once per genre of its film."""
    rows = (rating_rows(ratings).where(F.col("ts").isNotNull())
            .select("item_id", "rating", utc_month(F.col("ts")).alias("month")))
    per_film_month = rating_stats(rows, ["item_id", "month"])
    tagged = explode_genres(per_film_month.join(
        film_catalog(films, genres).select("item_id", "genre_entries"), "item_id"))
    return roll_up_stats(tagged, ["genre", "month"]).select("genre", "month", "rating_count", "avg_rating")


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per rater: rating rows, mean, distinct films, first and last rating time."""
    return (rating_rows(ratings).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.sum("rating").cast("long").alias("_sum"),
                 F.countDistinct("item_id").alias("distinct_films"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select("user_id", "rating_count", mean(F.col("_sum"), F.col("rating_count")).alias("avg_rating"),
                    "distinct_films", "first_ts", "last_ts"))


def film_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per film: how many rows gave each star value 1-5, and how many gave anything else."""
    r = F.col("rating")
    stars = [F.sum(F.when(r == s, 1).otherwise(0)).cast("long").alias(f"stars_{s}") for s in range(1, 6)]
    other = F.sum(F.when(~r.between(1, 5), 1).otherwise(0)).cast("long").alias("other")
    return rating_rows(ratings).groupBy("item_id").agg(*stars, other)


def rating_year_vs_release_year(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Rating rows and mean by the film's release year and the rating's UTC year."""
    rows = (rating_rows(ratings).where(F.col("ts").isNotNull())
            .select("item_id", "rating", utc_year(F.col("ts")).alias("rating_year")))
    per_film_year = rating_stats(rows, ["item_id", "rating_year"])
    dated = per_film_year.join(film_catalog(films).select("item_id", "release_year"), "item_id")
    return roll_up_stats(dated, ["release_year", "rating_year"]).select(
        "release_year", "rating_year", "rating_count", "avg_rating")


def film_cumulative_counts(ratings: DataFrame) -> DataFrame:
    """Per film and UTC day: that day's rating rows and the running total up to it.

    The running total is a window over the daily counts, so a film's window
    holds one row per day it was rated, however many ratings it has.
    """
    daily = (rating_rows(ratings).where(F.col("ts").isNotNull())
             .groupBy("item_id", utc_day(F.col("ts")).alias("day"))
             .agg(F.count(F.lit(1)).alias("daily_count")))
    running = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_count", F.sum("daily_count").over(running).cast("long"))


def _month_index(ts):
    day = utc_day(ts)
    return F.year(day) * 12 + F.month(day) - 1


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Raters grouped by the month of their first rating, and how many are active each later month."""
    active = (rating_rows(ratings).where(F.col("ts").isNotNull())
              .select("user_id", _month_index(F.col("ts")).alias("m")).distinct())
    cohorts = active.groupBy("user_id").agg(F.min("m").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (active.join(cohorts, "user_id")
                .groupBy("cohort", (F.col("m") - F.col("cohort")).cast("int").alias("month_offset"))
                .agg(F.count(F.lit(1)).alias("active_users")))
    label = F.format_string("%04d-%02d", (F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"))
    return (activity.join(sizes, "cohort")
            .select(label.alias("cohort_month"), "month_offset", "active_users", "cohort_size"))


def user_sessions(ratings: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Each rater's activity split into sessions at gaps longer than ``gap_seconds``.

    Any rating value counts; rows without a time do not.
    """
    sessions = gap_sessions(ratings.select("user_id", "ts"), "user_id", "ts", gap_seconds, bucket_seconds)
    return sessions.select("user_id", "session_no", "session_start", "session_end", "rating_rows")


def session_positions(ratings: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Each valid rating with its session, its position there (by time, then line) and the session's number of valid ratings.

    Ratings that are null or out of range hold a session together but have no position.
    """
    timed = ratings.where(F.col("ts").isNotNull()).select("user_id", "ts", "seq", "rating")
    sessions = session_numbers(timed, "user_id", "ts", gap_seconds, bucket_seconds).drop("_n")
    rated = timed.where(F.col("rating").between(1, 5)).join(sessions, ["user_id", "ts"])
    return bucketed_positions(rated, ["user_id", "session_no"], ["ts", "seq"],
                              F.floor(F.col("ts") / F.lit(bucket_seconds)), total_col="rated_rows")


def session_rating_drift(ratings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per session of two or more valid ratings, the mean of its first and of its last half, and whether it fell.

    The middle rating of an odd number belongs to neither half.
    """
    half, pos, n = F.floor(F.col("rated_rows") / 2), F.col("pos"), F.col("rated_rows")
    sums = (session_positions(ratings, gap_seconds).where(n >= 2).groupBy("user_id", "session_no", "rated_rows")
            .agg(F.sum(F.when(pos <= half, F.col("rating")).otherwise(0)).alias("early"),
                 F.sum(F.when(pos > n - half, F.col("rating")).otherwise(0)).alias("late")))
    return sums.select("user_id", "session_no", "rated_rows", mean(F.col("early"), half).alias("early_avg"),
                       mean(F.col("late"), half).alias("late_avg"), (F.col("late") < F.col("early")).alias("later_lower"))


def rating_by_session_position(ratings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Number and mean of the valid ratings at each position over all sessions."""
    return (rating_stats(session_positions(ratings, gap_seconds), ["pos"])
            .select(F.col("pos").alias("position"), "rating_count", "avg_rating"))


def _matched_segment_film_counts(ratings: DataFrame, viewers: DataFrame, segment: str) -> DataFrame:
    matched = (rating_rows(ratings).select("user_id", "item_id")
               .join(viewer_rows(viewers).select("user_id", segment), "user_id"))
    return matched.groupBy(segment, "item_id").agg(F.count(F.lit(1)).alias("n"))


def _segment_genre_counts(ratings, films, genres, viewers, segment: str) -> DataFrame:
    per_film = _matched_segment_film_counts(ratings, viewers, segment)
    tagged = explode_genres(per_film.join(film_catalog(films, genres).select("item_id", "genre_entries"),
                                          "item_id"))
    return tagged.groupBy(segment, "genre").agg(F.sum("n").cast("long").alias("rating_count"))


def genre_share_by_gender(ratings, films, genres, viewers) -> DataFrame:
    """Share of each gender's genre-tagged rating rows that falls in each genre."""
    counts = _segment_genre_counts(ratings, films, genres, viewers, "gender")
    # The per-gender total is a window over the small (gender, genre) table.
    total = F.sum("rating_count").over(Window.partitionBy("gender"))
    return counts.select("gender", "genre", "rating_count",
                         (F.col("rating_count").cast("double") / total.cast("double")).alias("share"))


def segment_genre_lift(ratings, films, genres, viewers, segment: str) -> DataFrame:
    """Lift of each (segment value, genre): the segment's share of rows in the genre
    over all raters' share, (c(s, g) / c(s)) / (c(g) / c)."""
    c = _segment_genre_counts(ratings, films, genres, viewers, segment)
    if segment == "age_band":
        c = c.where(F.col("age_band").isNotNull())
    by_segment = c.groupBy(segment).agg(F.sum("rating_count").alias("c_s"))
    # At most one row per genre, so the grand total is a window over a handful of rows.
    by_genre = (c.groupBy("genre").agg(F.sum("rating_count").alias("c_g"))
                .withColumn("c_all", F.sum("c_g").over(Window.partitionBy())))
    joined = c.join(by_segment, segment).join(by_genre, "genre")
    lift = ((F.col("rating_count").cast("double") / F.col("c_s").cast("double"))
            / (F.col("c_g").cast("double") / F.col("c_all").cast("double")))
    return joined.select(segment, "genre", "rating_count", lift.alias("lift"))


def occupation_genre_lift(ratings, films, genres, viewers) -> DataFrame:
    """How much more (lift > 1) or less an occupation rates a genre than all raters do."""
    return segment_genre_lift(ratings, films, genres, viewers, "occupation")


def age_band_genre_lift(ratings, films, genres, viewers) -> DataFrame:
    """How much more (lift > 1) or less an age band rates a genre than all raters with a known age do."""
    return segment_genre_lift(ratings, films, genres, viewers, "age_band")


def rating_cube_by_demographics(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Rating rows and mean for every combination of age band, gender and occupation, with subtotals.

    Ratings are first reduced to one (sum, count) per rater, then matched to
    viewer rows, reduced again to one row per combination, and only that small
    table goes through the cube.
    """
    per_user = (rating_rows(ratings).groupBy("user_id")
                .agg(F.sum("rating").cast("long").alias("s"), F.count(F.lit(1)).alias("n")))
    per_combo = (per_user.join(viewer_rows(viewers), "user_id")
                 .groupBy("age_band", "gender", "occupation")
                 .agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    cube = (per_combo.cube("age_band", "gender", "occupation")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("n").cast("long").alias("rating_count"),
                 F.sum("s").cast("long").alias("_sum")))
    return cube.select("grouping_id", "age_band", "gender", "occupation", "rating_count",
                       mean(F.col("_sum"), F.col("rating_count")).alias("avg_rating"))


def genre_cooccurrence(films: DataFrame, genres: DataFrame) -> DataFrame:
    """How many films carry each pair of genres (genre_a has the smaller genre id).

    A film's genre set has at most 19 entries, so its pairs are generated
    inside its own row (at most 171) instead of by a self-join.
    """
    from reelmetrics.plans.dimensions import film_genres

    sets = (film_genres(films, genres)
            .groupBy("item_id")
            .agg(F.array_sort(F.collect_set(F.struct("genre_id", "genre"))).alias("g")))
    pairs = F.flatten(F.transform(
        "g", lambda x, i: F.transform(F.slice("g", i + 2, 19), lambda y: F.struct(
            x["genre"].alias("genre_a"), y["genre"].alias("genre_b")))))
    return (sets.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("film_count")))
