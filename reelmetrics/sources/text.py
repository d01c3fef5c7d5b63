"""Typed readers and writers for the headerless tab- and pipe-separated text layouts.

* ratings: tab-separated ``user_id, item_id, rating, ts``;
* catalogue: pipe-separated ``item_id|title|release_date|video_release_date|url|`` then 19 flags;
* viewers: pipe-separated ``user_id|age|gender|occupation|zip_code``.

Files are read with Spark's CSV reader and a fixed schema (no inference, no
quoting), so the scan is split across tasks and pruned to the columns a query
uses. A malformed value in a column that is read fails the job. Empty
strings read as '' rather than null, as they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.operators.positions import bucketed_positions, line_positions
from reelmetrics.schemas import GENRE_FLAG_COUNT

_COMMON = {"header": "false", "quote": "", "escape": "", "mode": "FAILFAST",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

RATINGS_TEXT = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()), T.StructField("ts", T.LongType()),
])

FILMS_TEXT = T.StructType(
    [T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType()),
     T.StructField("release_date", T.StringType()), T.StructField("video_release_date", T.StringType()),
     T.StructField("url", T.StringType())]
    + [T.StructField(f"flag_{i}", T.StringType()) for i in range(GENRE_FLAG_COUNT)])

VIEWERS_TEXT = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()), T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])


def _reader(spark: SparkSession, sep: str, schema: T.StructType, encoding: str):
    return (spark.read.options(**_COMMON).option("sep", sep).option("encoding", encoding)
            .schema(schema))


def _empty_strings(df: DataFrame) -> DataFrame:
    """Text has no nulls: an empty text field is ''."""
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The lines of text files as delivered lines: ``file_name``, ``line_no``, ``line`` and ``received_at``.

    Nothing is parsed, so a malformed line does no harm here. ``received_at`` is when the file
    was last changed. Large files are read in pieces, whose lines are numbered apart.
    """
    text = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), text.alias("line"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row"))
    numbered = bucketed_positions(lines, ["file_name"], ["_row"], F.col("_start"), "line_no")
    return numbered.select("file_name", "line_no", "line", "received_at")


def read_ratings_text(spark: SparkSession, path: str, encoding: str = "UTF-8",
                      with_seq: bool = False) -> DataFrame:
    """Ratings from tab-separated text.

    With ``with_seq`` the rows get ``seq`` = 1..N by file path, then by position
    in the file, for the line-order splits.
    """
    df = _reader(spark, "\t", RATINGS_TEXT, encoding).csv(path)
    if not with_seq:
        return df
    # Spark reads large files first and in pieces, so its row ids only order the rows within a piece.
    pieces = df.select(*df.columns, F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row"))
    rows = pieces.withColumn("_row", F.row_number().over(Window.partitionBy("_file", "_start").orderBy("_row")))
    return line_positions(rows, ["_file", "_start"], "_row", pos_col="seq").drop("_file", "_start", "_row")


def read_films_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Catalogue rows from pipe-separated text, with the 19 flags gathered into ``flags``."""
    raw = _empty_strings(_reader(spark, "|", FILMS_TEXT, encoding).csv(path))
    flags = F.array(*[F.col(f"flag_{i}") for i in range(GENRE_FLAG_COUNT)])
    return raw.select("item_id", "title", "release_date", "video_release_date", "url", flags.alias("flags"))


def read_viewers_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Viewer rows from pipe-separated text."""
    return _empty_strings(_reader(spark, "|", VIEWERS_TEXT, encoding).csv(path))


def write_ratings_text(ratings: DataFrame, path: str) -> None:
    """Write ratings back in the tab-separated layout (one folder of part files)."""
    (ratings.select("user_id", "item_id", "rating", "ts").write.mode("overwrite")
     .options(sep="\t", header="false", quote="", ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false").csv(path))


def write_films_text(films: DataFrame, path: str) -> None:
    """Write catalogue rows back in the pipe-separated layout."""
    cols = [F.col(c) for c in ("item_id", "title", "release_date", "video_release_date", "url")]
    flags = [F.get("flags", i).alias(f"flag_{i}") for i in range(GENRE_FLAG_COUNT)]
    (films.select(*cols, *flags).write.mode("overwrite")
     .options(sep="|", header="false", quote="", emptyValue="", ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false").csv(path))


def write_viewers_text(viewers: DataFrame, path: str) -> None:
    """Write viewer rows back in the pipe-separated layout."""
    (viewers.select("user_id", "age", "gender", "occupation", "zip_code").write.mode("overwrite")
     .options(sep="|", header="false", quote="", emptyValue="", ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false").csv(path))
