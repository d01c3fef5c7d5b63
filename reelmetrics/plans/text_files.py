"""Work from the original text files alone: tab-separated ratings, pipe-separated films and viewers.

A film or viewer on several lines has the values of its latest valid line. Every rating line
counts, also one that repeats another. Invalid lines take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.functions.columns import genre_lookup
from reelmetrics.plans.batch import report_documents
from reelmetrics.plans.ingest import merge_new_ratings, upsert_films, upsert_viewers
from reelmetrics.schemas import DEFAULT_GENRES, FILMS, GENRES, RATINGS, VIEWERS
from reelmetrics.sinks.writers import write_table
from reelmetrics.sources import deliveries
from reelmetrics.sources.text import read_lines


def films_and_viewers(film_lines: DataFrame, viewer_lines: DataFrame, genres: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalogue and the viewers that the lines describe."""
    spark = film_lines.sparkSession
    return (upsert_films(spark.createDataFrame([], FILMS), film_lines, genres),
            upsert_viewers(spark.createDataFrame([], VIEWERS), viewer_lines))


def reports_from_lines(rating_lines: DataFrame, film_lines: DataFrame, viewer_lines: DataFrame, genres: DataFrame) -> DataFrame:
    """The thirteen report collections, as ``report_documents`` returns them, with no tables but the lines."""
    films, viewers = films_and_viewers(film_lines, viewer_lines, genres)
    return report_documents(deliveries.parse_rating_lines(rating_lines), films, genres, viewers)


def import_text_files(spark: SparkSession, ratings: str, films: str, viewers: str, data_dir: str, encoding: str = "UTF-8") -> None:
    """Make the tables of a new data folder from text files, so that every query can run over them.

    Each path may name a file, a folder or a pattern. Ratings are numbered by the files' times and
    names, then by line. Invalid lines go to ``<data_dir>/rejects`` with what is wrong with them.
    Fails if the folder already holds one of the tables.
    """
    lines = [read_lines(spark, path, encoding) for path in (ratings, films, viewers)]
    genres = spark.createDataFrame([(name, i) for i, name in enumerate(DEFAULT_GENRES)], GENRES)
    catalogue, people = films_and_viewers(lines[1], lines[2], genres)
    lookup = genre_lookup(genres)
    tables = {
        "ratings.parquet": merge_new_ratings(spark.createDataFrame([], RATINGS), lines[0]),
        "films.parquet": catalogue, "viewers.parquet": people, "genres.parquet": genres,
        "occupations.parquet": people.select("occupation").distinct(),
        "rejects/ratings": deliveries.rating_line_rejects(lines[0]),
        "rejects/films": deliveries.film_line_rejects(lines[1], lookup),
        "rejects/viewers": deliveries.viewer_line_rejects(lines[2]),
    }
    for name, table in tables.items():
        write_table(table, f"{data_dir.rstrip('/')}/{name}", mode="errorifexists")
