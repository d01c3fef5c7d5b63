"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they run inside whole-stage
generated code with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.schemas import GENRE_FLAG_COUNT

SECONDS_PER_DAY = 86400


def genre_lookup(genres: DataFrame) -> list[tuple[int, str]]:
    """The (genre_id, genre) pairs for flag positions 0-18.

    Only the 19 flag positions can ever be set, so at most 19 rows reach the
    driver however large the genres table is; they become literals in the
    decoding expression instead of a join.
    """
    rows = (genres.where(F.col("genre_id").between(0, GENRE_FLAG_COUNT - 1))
            .select("genre_id", "genre").distinct().collect())
    lookup: dict[int, str] = {}
    for row in rows:
        if row.genre_id in lookup and lookup[row.genre_id] != row.genre:
            raise ValueError(f"genre id {row.genre_id} has more than one name")
        lookup[row.genre_id] = row.genre
    return sorted(lookup.items())


def genre_entries(flags: Column, lookup: Sequence[tuple[int, str]]) -> Column:
    """Array of struct(genre_id, genre) for the flags that hold exactly "1".

    Positions missing from a short list, and a null list, give no genre.
    Entries come in genre_id order.
    """
    if not lookup:
        return F.array().cast("array<struct<genre_id:int,genre:string>>")
    candidates = [
        F.when(F.get(flags, gid) == F.lit("1"),
               F.struct(F.lit(gid).cast("int").alias("genre_id"), F.lit(name).alias("genre")))
        for gid, name in lookup
    ]
    return F.coalesce(F.filter(F.array(*candidates), lambda e: e.isNotNull()),
                      F.array().cast("array<struct<genre_id:int,genre:string>>"))


def genre_names(flags: Column, lookup: Sequence[tuple[int, str]]) -> Column:
    """The genre names of a flag list, in genre_id order (empty if none)."""
    return F.transform(genre_entries(flags, lookup), lambda e: e["genre"])


def age_band(age: Column) -> Column:
    """Ten-year band with an inclusive upper bound: 10 -> '0-10', 11 -> '10-20'.

    Ages 1-80 get their band; every other known age falls in '80-90';
    a null age gives null.
    """
    upper = F.ceil(age / F.lit(10.0)) * 10
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age.between(1, 80), F.concat_ws("-", (upper - 10).cast("string"), upper.cast("string")))
            .otherwise(F.lit("80-90")))


def release_year(release_date: Column) -> Column:
    """The last four characters of the date when they are ASCII digits, else 'unknown'."""
    tail = F.substring(F.coalesce(release_date, F.lit("")), -4, 4)
    return F.when(tail.rlike(r"\A[0-9]{4}\z"), tail).otherwise(F.lit("unknown"))


def legacy_release_year(release_date: Column) -> Column:
    """The legacy year label: characters 7-10 of the date.

    For 'dd-Mon-yyyy' that is '-yyy' (a decade fragment such as '-199'); a
    one-digit day gives the real year. Dates of at most one character are
    'unknown', and dates of 2 to 9 characters stop the job with an error.
    """
    d = F.coalesce(release_date, F.lit(""))
    return (F.when(F.length(d) <= 1, F.lit("unknown"))
            .when(F.length(d) < 10, F.raise_error(F.concat(F.lit("release date too short for a year: "), d)))
            .otherwise(F.substring(d, 7, 4)))


def lacks_legacy_year(release_date: Column) -> Column:
    """Whether the date is too short for a legacy year label (2 to 9 characters)."""
    return F.length(F.coalesce(release_date, F.lit(""))).between(2, 9)


def empty_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def utc_day(unix_seconds: Column) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(unix_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month(unix_seconds: Column) -> Column:
    """'yyyy-MM' of Unix seconds in UTC."""
    return F.date_format(utc_day(unix_seconds), "yyyy-MM")


def utc_year(unix_seconds: Column) -> Column:
    """Four-digit UTC calendar year of Unix seconds."""
    return F.date_format(utc_day(unix_seconds), "yyyy")


def timestamp_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return utc_day(F.unix_seconds(ts))
