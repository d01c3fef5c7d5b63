"""Clean dimension tables: films with year and genres, the film-genre bridge, viewers with age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.columns import genre_entries, genre_lookup
from reelmetrics.plans.inputs import explode_genres, film_catalog, viewer_rows


def film_dimension(films: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per film: item_id, title ('' for null), release_year label, genre names.

    Genre names come in genre_id order; a film without genres has an empty list.
    """
    return film_catalog(films, genres).select(
        "item_id", "title", "release_year",
        F.transform("genre_entries", lambda e: e["genre"]).alias("genres"))


def film_genres(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Bridge table: one row per (item_id, genre_id) flagged "1" on some row of the film."""
    lookup = genre_lookup(genres)
    decoded = (films.select("item_id", "flags").distinct()
               .select("item_id", genre_entries(F.col("flags"), lookup).alias("genre_entries")))
    return explode_genres(decoded).select("item_id", "genre_id", "genre").distinct()


def viewer_dimension(viewers: DataFrame) -> DataFrame:
    """Distinct viewer rows with their age band; null gender and occupation read as ''.

    An id with conflicting rows keeps them all, as the demographic reports count them.
    """
    return viewer_rows(viewers).select("user_id", "age", "age_band", "gender", "occupation")
