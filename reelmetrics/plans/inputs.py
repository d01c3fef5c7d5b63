"""The cleaned inputs every report starts from.

* rating rows: ratings with a non-null rating, every row counted as given;
* the film catalogue: one row per film id with title, release year and genres;
* viewer rows: distinct viewer rows with their age band.

Films carry their genres as an array column decoded from the 19 flags, so a
rating joins its film once and is expanded to one row per genre after the
join, inside the same stage as the partial aggregation that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.columns import (
    age_band, empty_if_null, genre_entries, genre_lookup, legacy_release_year, release_year,
)


def rating_rows(ratings: DataFrame) -> DataFrame:
    """Ratings with a known star value; repeats, re-rates and odd values count as given."""
    return ratings.where(F.col("rating").isNotNull())


def film_catalog(films: DataFrame, genres: DataFrame | None = None, legacy_year: bool = False) -> DataFrame:
    """One row per film id: item_id, title, release_date, release_year, genre_entries.

    Repeated catalogue rows collapse: rows sharing an id are copies of each
    other, so distinct (id, title, date, flags) rows are one row per film, and
    a distinct over key columns only needs a hash aggregate. Null strings
    read as ''. ``genre_entries`` is an array of struct(genre_id,
    genre) in genre_id order; it is empty when no genres table is given.
    ``legacy_year`` uses the legacy year label (see ``legacy_release_year``).
    """
    lookup = genre_lookup(genres) if genres is not None else []
    distinct = films.select("item_id", "title", "release_date", "flags").distinct()
    return distinct.select(
        "item_id",
        empty_if_null(F.col("title")).alias("title"),
        empty_if_null(F.col("release_date")).alias("release_date"),
        (legacy_release_year if legacy_year else release_year)(F.col("release_date")).alias("release_year"),
        genre_entries(F.col("flags"), lookup).alias("genre_entries"),
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """One row per element of ``genre_entries`` with genre_id and genre columns."""
    others = [c for c in df.columns if c != "genre_entries"]
    return (df.select(*others, F.explode("genre_entries").alias("_g"))
            .select(*others, F.col("_g.genre_id").alias("genre_id"), F.col("_g.genre").alias("genre")))


def viewer_rows(viewers: DataFrame) -> DataFrame:
    """Distinct viewer rows with age_band; null gender and occupation read as ''.

    A viewer id registered twice with different attributes keeps both rows,
    so its ratings count once under each.
    """
    return (viewers.select("user_id", "age", "gender", "occupation", "zip_code").distinct()
            .select("user_id", "age",
                    age_band(F.col("age")).alias("age_band"),
                    empty_if_null(F.col("gender")).alias("gender"),
                    empty_if_null(F.col("occupation")).alias("occupation")))
