"""Typed schemas of the three core tables and the delivered-line tables.

Ratings, films and viewers arrive as headerless tab- and pipe-separated text with a fixed,
positional layout; these schemas give each position its name and type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Number of genre flags on every catalogue line (genre ids 0-18).
GENRE_FLAG_COUNT = 19

# The genre names by flag position, as the catalogue format defines them.
# Used when no genres table is at hand (for example when reading raw text).
DEFAULT_GENRES = (
    "unknown", "Action", "Adventure", "Animation", "Children's", "Comedy",
    "Crime", "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror",
    "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

FILMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("video_release_date", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("flags", T.ArrayType(T.StringType())),
])

VIEWERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

GENRES = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("genre_id", T.IntegerType()),
])

OCCUPATIONS = T.StructType([T.StructField("occupation", T.StringType())])

DELIVERED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "ratings": RATINGS,
    "films": FILMS,
    "viewers": VIEWERS,
    "genres": GENRES,
    "occupations": OCCUPATIONS,
    "rating_lines": DELIVERED_LINES,
    "film_lines": DELIVERED_LINES,
    "viewer_lines": DELIVERED_LINES,
}
