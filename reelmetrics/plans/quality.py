"""Data-quality checks on ratings, the catalogue and viewers.

Row-level checks are plain column expressions. Checks that compare a row with
other rows (repeats, unknown ids, conflicting dimension rows) are written as
an aggregation followed by a join, never as a window over the compared group.
Ratings meet the catalogue in a spread join, so those of one very popular film
are checked in many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.joins import spread_join
from reelmetrics.plans.inputs import film_catalog
from reelmetrics.sinks.writers import write_split

RATING_CHECKS = ("null_rating", "rating_out_of_range", "null_ts", "unknown_user",
                 "unknown_film", "repeated_content", "repeated_pair")
QUARANTINE_CHECKS = RATING_CHECKS[:-1]
CONTENT = ("user_id", "item_id", "rating", "ts")


def _out_of_range(rating: Column) -> Column:
    return rating.isNotNull() & ~rating.between(1, 5)


def _known_ids(df: DataFrame, col: str, flag: str) -> DataFrame:
    return df.select(col).distinct().withColumn(flag, F.lit(True))


def validate_ratings(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    """How many ratings rows fail each of the seven checks (all seven always listed)."""
    r = F.col("rating")
    row_checks = ratings.agg(
        F.sum(F.when(r.isNull(), 1).otherwise(0)).alias("null_rating"),
        F.sum(F.when(_out_of_range(r), 1).otherwise(0)).alias("rating_out_of_range"),
        F.sum(F.when(F.col("ts").isNull(), 1).otherwise(0)).alias("null_ts"))
    # Unknown ids: count rows per id first, so only one row per id meets the dimension.
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    unknown_user = (per_user.join(viewers.select("user_id").distinct(), "user_id", "left_anti")
                    .agg(F.sum("n").alias("unknown_user")))
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    unknown_film = (per_item.join(films.select("item_id").distinct(), "item_id", "left_anti")
                    .agg(F.sum("n").alias("unknown_film")))
    # Every row of a group after its first (by seq) is a repeat: n - 1 per group.
    repeated_content = (ratings.groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("n"))
                        .agg(F.sum(F.col("n") - 1).alias("repeated_content")))
    repeated_pair = (ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
                     .agg(F.sum(F.col("n") - 1).alias("repeated_pair")))
    parts = [row_checks.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("check"), F.col(c).alias("failing_rows"))
                for c in ("null_rating", "rating_out_of_range", "null_ts")])).alias("x")).select("x.*")]
    for df, name in ((unknown_user, "unknown_user"), (unknown_film, "unknown_film"),
                     (repeated_content, "repeated_content"), (repeated_pair, "repeated_pair")):
        parts.append(df.select(F.lit(name).alias("check"), F.col(name).alias("failing_rows")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("check", F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows"))


def _with_reasons(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    # Only content that occurs more than once can repeat.
    first_seq = (ratings.groupBy(*CONTENT).agg(F.min("seq").alias("_first_seq"), F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1).drop("_n"))
    # Viewers and repeats grow with the ratings, and once compressed they look small enough for a broadcast
    # through the driver long after they are too large for one. A sort-merge join keeps them in the tasks.
    known = spread_join(ratings, _known_ids(films, "item_id", "_known_film"), ["item_id"], "user_id", "left")
    tagged = (known.join(_known_ids(viewers, "user_id", "_known_user").hint("merge"), "user_id", "left")
              .join(first_seq.withColumnRenamed("user_id", "_u").withColumnRenamed("item_id", "_i")
                    .withColumnRenamed("rating", "_r").withColumnRenamed("ts", "_t").hint("merge"),
                    (F.col("user_id").eqNullSafe(F.col("_u")) & F.col("item_id").eqNullSafe(F.col("_i"))
                     & F.col("rating").eqNullSafe(F.col("_r")) & F.col("ts").eqNullSafe(F.col("_t"))),
                    "left"))
    r = F.col("rating")
    conditions = {
        "null_rating": r.isNull(),
        "rating_out_of_range": _out_of_range(r),
        "null_ts": F.col("ts").isNull(),
        "unknown_user": F.col("_known_user").isNull(),
        "unknown_film": F.col("_known_film").isNull(),
        "repeated_content": F.col("seq") > F.col("_first_seq"),
    }
    reasons = F.filter(F.array(*[F.when(conditions[c], F.lit(c)) for c in QUARANTINE_CHECKS]),
                       lambda x: x.isNotNull())
    return tagged.select("user_id", "item_id", "rating", "ts", "seq", reasons.alias("reasons"))


def split_ratings(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): together exactly the input rows.

    Quarantined rows carry ``reasons``, the failed check names in check order.
    Re-rates of a film by the same viewer are not failures.
    """
    tagged = _with_reasons(ratings, films, viewers)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return clean, quarantined


def write_ratings_split(ratings: DataFrame, films: DataFrame, viewers: DataFrame, clean_dir: str,
                        quarantine_dir: str, fmt: str = "parquet") -> tuple[str, str]:
    """Write clean rows and quarantined rows (with reasons) to their own tables.

    Both come from one computation of the checks, so together they hold every
    input row exactly once.
    """
    tagged = _with_reasons(ratings, films, viewers)
    return write_split(tagged, F.size("reasons") == 0, clean_dir, quarantine_dir, fmt,
                       first_columns=["user_id", "item_id", "rating", "ts", "seq"])


def quarantine_ratings(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    """The ratings rows failing at least one check, with every reason they fail."""
    return split_ratings(ratings, films, viewers)[1]


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Each viewer's current rating of each film: the valid (1-5) row with the
    latest time (a missing time counts as oldest), ties to the latest seq.

    Picked with a max over a struct, so it aggregates map-side like a sum.
    """
    valid = ratings.where(F.col("rating").between(1, 5))
    latest = F.max(F.struct(F.col("ts").isNotNull().alias("has_ts"),
                            F.coalesce(F.col("ts"), F.lit(0)).alias("t"),
                            F.col("seq").alias("s"), F.col("rating").alias("r"), F.col("ts").alias("ts")))
    return (valid.groupBy("user_id", "item_id").agg(latest.alias("_m"))
            .select("user_id", "item_id", F.col("_m.r").alias("rating"), F.col("_m.ts").alias("ts"),
                    F.col("_m.s").alias("seq")))


def dangling_references(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    """Rater and film ids used by ratings but missing from viewers or films, with their row counts."""
    users = (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_rows"))
             .join(viewers.select("user_id").distinct(), "user_id", "left_anti")
             .select(F.lit("user").alias("kind"), F.col("user_id").alias("missing_id"), "rating_rows"))
    items = (ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("rating_rows"))
             .join(films.select("item_id").distinct(), "item_id", "left_anti")
             .select(F.lit("film").alias("kind"), F.col("item_id").alias("missing_id"), "rating_rows"))
    return users.unionByName(items)


def title_namesakes(films: DataFrame) -> DataFrame:
    """Titles (compared exactly) held by two or more film ids, with those ids ascending."""
    titled = (films.select("item_id", F.coalesce(F.col("title"), F.lit("")).alias("title")).distinct())
    return (titled.groupBy("title")
            .agg(F.count(F.lit(1)).alias("film_count"), F.sort_array(F.collect_list("item_id")).alias("item_ids"))
            .where(F.col("film_count") >= 2))


# Release dates read as '<one or two digits>-<English month abbreviation>-<four digits>'.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
RELEASE_DATE_PATTERN = r"\A[0-9]{1,2}-(" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{4}\z"


def film_catalog_issues(films: DataFrame) -> DataFrame:
    """(item_id, issue) for catalogue rows whose title, date or genre flags reports would misread."""
    rows = films.select("item_id", "title", "release_date", "flags").distinct()
    title, date, flags = F.col("title"), F.col("release_date"), F.col("flags")
    conflicting = (films.distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("_rows"))
                   .where(F.col("_rows") > 1).select("item_id", F.lit(True).alias("_conflict")))
    checks = {
        "missing_title": title.isNull() | (F.trim(title) == ""),
        "padded_title": title.startswith(" ") | title.endswith(" "),
        "missing_release_date": date.isNull() | (date == ""),
        "bad_release_date": date.isNotNull() & (date != "") & ~date.rlike(RELEASE_DATE_PATTERN),
        "flag_count": flags.isNull() | (F.size(flags) != 19),
        "bad_flag": F.coalesce(F.exists(flags, lambda x: x.isNull() | ~x.isin("0", "1")), F.lit(False)),
        "no_genre": ~F.coalesce(F.exists(flags, lambda x: x == "1"), F.lit(False)),
    }
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    per_row = rows.select("item_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    conflicts = conflicting.select("item_id", F.lit("conflicting_rows").alias("issue"))
    return per_row.unionByName(conflicts).distinct()


def viewer_issues(viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """(user_id, issue) for viewer rows whose age, gender, occupation or zip code reports would misread."""
    rows = viewers.select("user_id", "age", "gender", "occupation", "zip_code").distinct()
    known = occupations.select(F.col("occupation").alias("_occ")).distinct().withColumn("_known_occ", F.lit(True))
    rows = rows.join(known, rows["occupation"] == known["_occ"], "left")
    conflicting = (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
                   .where(F.col("_rows") > 1).select("user_id", F.lit("conflicting_rows").alias("issue")))
    age, gender = F.col("age"), F.col("gender")
    checks = {
        "missing_age": age.isNull(),
        "age_out_of_range": age.isNotNull() & ((age < 1) | (age > 120)),
        "bad_gender": gender.isNull() | ~gender.isin("M", "F"),
        "unknown_occupation": F.col("_known_occ").isNull(),
        "missing_zip": F.col("zip_code").isNull() | (F.col("zip_code") == ""),
    }
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    per_row = rows.select("user_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    return per_row.unionByName(conflicting).distinct()


def unrated_films(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue films whose id appears in no ratings row at all."""
    catalog = film_catalog(films).select("item_id", "title")
    return catalog.join(ratings.select("item_id").distinct(), "item_id", "left_anti")


def inactive_viewers(viewers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Viewer ids that appear in no ratings row."""
    return (viewers.select("user_id").distinct()
            .join(ratings.select("user_id").distinct(), "user_id", "left_anti"))
