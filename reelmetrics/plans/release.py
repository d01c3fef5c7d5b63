"""A clean dataset for publication: active raters with complete demographics, renumbered from 1."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.positions import dense_positions
from reelmetrics.schemas import FILMS, VIEWERS
from reelmetrics.session import checkpoint_dir
from reelmetrics.sinks.writers import write_table, write_text_lines
from reelmetrics.sources import text


class Release(NamedTuple):
    """The published ratings, and the kept viewers and films, all with their new ids."""

    ratings: DataFrame
    viewers: DataFrame
    films: DataFrame


def _complete_viewers(viewers: DataFrame) -> DataFrame:
    """Viewers registered with one set of attributes only, none of them missing."""
    fields = VIEWERS.fieldNames()[1:]
    rows = (viewers.select(*VIEWERS.fieldNames()).distinct().groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*fields)).alias("v")).where(F.col("n") == 1))
    told = F.col("age").isNotNull()
    for name in ("gender", "occupation", "zip_code"):
        told = told & (F.coalesce(name, F.lit("")) != "")
    return rows.select("user_id", "v.*").where(told)


def release_dataset(ratings: DataFrame, films: DataFrame, viewers: DataFrame, least_ratings: int = 20) -> Release:
    """Each kept rater's latest valid rating of every catalogued film.

    A rater is kept with complete demographics and at least ``least_ratings``
    such ratings. New ids follow the order of the old ones, without gaps.
    """
    checkpoint_dir(ratings.sparkSession)
    catalogue = films.select(*FILMS.fieldNames()).distinct()
    latest = (ratings.where(F.col("rating").between(1, 5) & F.col("ts").isNotNull())
              .groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "seq", "rating")).alias("r"))
              .select("user_id", "item_id", "r.rating", "r.ts")
              .join(catalogue.select("item_id").distinct(), "item_id", "left_semi").checkpoint())
    active = latest.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_ratings)
    raters = _complete_viewers(viewers).join(active, "user_id", "left_semi").checkpoint()
    raters = dense_positions(raters, ["user_id"], pos_col="new_user").checkpoint()
    kept = latest.join(raters.select("user_id", "new_user"), "user_id")
    rated = kept.select("item_id").distinct().checkpoint()
    rated = dense_positions(rated, ["item_id"], pos_col="new_item").checkpoint()
    return Release(
        kept.join(rated, "item_id").select(F.col("new_user").alias("user_id"), F.col("new_item").alias("item_id"), "rating", "ts"),
        raters.select(F.col("new_user").alias("user_id"), *VIEWERS.fieldNames()[1:]),
        catalogue.join(rated, "item_id").select(F.col("new_item").alias("item_id"), *FILMS.fieldNames()[1:]))


def write_release(release: Release, genres: DataFrame, occupations: DataFrame, out_dir: str) -> None:
    """Write the release as text below ``out_dir``: tab-separated ratings, pipe-separated films and viewers,
    the genre and occupation lists, and the numbers of viewers, films and ratings."""
    out = out_dir.rstrip("/")
    text.write_ratings_text(release.ratings, f"{out}/ratings")
    text.write_films_text(release.films, f"{out}/films")
    text.write_viewers_text(release.viewers, f"{out}/viewers")
    write_table(genres.select("genre", "genre_id"), f"{out}/genres", "csv", options={"sep": "|"})
    write_text_lines(occupations.select("occupation"), f"{out}/occupations")
    sizes = [(f"{df.count()} {name}",) for name, df in (("users", release.viewers), ("items", release.films), ("ratings", release.ratings))]
    write_text_lines(genres.sparkSession.createDataFrame(sizes, "value string").coalesce(1), f"{out}/info")
