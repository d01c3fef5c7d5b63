"""Parse and validate delivered text lines (ratings, catalogue and viewer updates).

Deliveries land as raw lines tagged with their file name, line number and
arrival time. A delivered line is identified by (file_name, line_no): a file
delivered again, or a line logged twice, counts once, with its earliest
arrival time. Validation is a chain of column expressions evaluated in one
pass; every line ends up either parsed or rejected with the first failing
check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.columns import genre_entries
from reelmetrics.schemas import GENRE_FLAG_COUNT

# First failing check of a rejected rating line, in the order they are tried.
REJECT_REASONS = ("empty", "field_count", "not_integer", "out_of_range")

_DIGITS = r"\A[0-9]+\z"


def earliest_copies(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) with its earliest received_at and that copy's line.

    A min over a struct is an ordinary aggregate, so repeated lines are
    combined map-side before the shuffle.
    """
    first = F.min(F.struct(F.col("received_at").alias("received_at"), F.col("line").alias("line")))
    return (lines.groupBy("file_name", "line_no").agg(first.alias("_first"))
            .select("file_name", "line_no", F.col("_first.line").alias("line"),
                    F.col("_first.received_at").alias("received_at")))


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty trailing fields."""
    pattern = "\\" + separator if separator in "|.^$*+?()[]{}\\" else separator
    return F.split(text, pattern, -1)


# Whole-line shapes. A line matching its shape has the right field count and
# all-digit numeric fields; only the value checks remain.
RATING_LINE_SHAPE = r"\A[0-9]+\t[0-9]+\t[0-9]+\t[0-9]{1,10}\z"
FILM_LINE_SHAPE = r"\A[0-9]+(\|[^|]*){4}(\|[01]){19}\z"
VIEWER_LINE_SHAPE = r"\A[0-9]+\|[0-9]{1,3}(\|[^|]*){3}\z"


def _staged(lines: DataFrame, separator: str) -> DataFrame:
    """Earliest copies with ``_text`` (carriage return removed) and ``_fields``."""
    return (earliest_copies(lines)
            .withColumn("_text", strip_carriage_return(F.col("line")))
            .withColumn("_fields", split_fields(F.col("_text"), separator)))


def _rating_values(fields: Column) -> dict[str, Column]:
    return {name: F.get(fields, i).try_cast("long") for i, name in enumerate(("user_id", "item_id", "rating", "ts"))}


def _rating_valid(text: Column, values: dict[str, Column]) -> Column:
    # Kept small on purpose: a filter on validity is evaluated below the projections.
    return F.coalesce(text.rlike(RATING_LINE_SHAPE) & (values["user_id"] >= 1) & (values["item_id"] >= 1)
                      & values["rating"].between(1, 5), F.lit(False))


def _rating_reason(text: Column, fields: Column, valid: Column) -> Column:
    all_digits = F.forall(fields, lambda f: f.rlike(_DIGITS))
    return (F.when(valid, F.lit(None).cast("string"))
            .when(text == "", F.lit("empty"))
            .when(F.size(fields) != 4, F.lit("field_count"))
            .when(~all_digits, F.lit("not_integer"))
            .otherwise(F.lit("out_of_range")))


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Delivered rating lines (each once) with parsed fields and ``reason`` (null when valid).

    Valid: after removing one trailing carriage return, exactly four
    tab-separated fields, each non-empty ASCII digits, with user_id >= 1,
    item_id >= 1, rating 1-5 and a timestamp of at most ten digits. Otherwise
    the reason is the first failing check: 'empty', 'field_count',
    'not_integer' or 'out_of_range'.
    """
    staged = _staged(lines, "\t")
    values = _rating_values(F.col("_fields"))
    staged = staged.withColumn("_valid", _rating_valid(F.col("_text"), values))
    return staged.select(
        "file_name", "line_no", "line", "received_at",
        _rating_reason(F.col("_text"), F.col("_fields"), F.col("_valid")).alias("reason"),
        *[F.when(F.col("_valid"), v).alias(k) for k, v in values.items() if k != "rating"],
        F.when(F.col("_valid"), values["rating"].cast("int")).alias("rating"),
    ).select("file_name", "line_no", "line", "received_at", "reason", "user_id", "item_id", "rating", "ts")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings from the valid delivered lines, one row per delivered line."""
    staged = _staged(lines, "\t")
    values = _rating_values(F.col("_fields"))
    return (staged.where(_rating_valid(F.col("_text"), values))
            .select("file_name", "line_no", values["user_id"].alias("user_id"), values["item_id"].alias("item_id"),
                    values["rating"].cast("int").alias("rating"), values["ts"].alias("ts"), "received_at"))


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """Invalid delivered rating lines, exactly as received, with the first failing check."""
    staged = _staged(lines, "\t")
    invalid = staged.where(~_rating_valid(F.col("_text"), _rating_values(F.col("_fields"))))
    return invalid.select("file_name", "line_no", "line",
                          _rating_reason(F.col("_text"), F.col("_fields"), F.lit(False)).alias("reason"),
                          "received_at")


FILM_FIELD_COUNT = 5 + GENRE_FLAG_COUNT


def _film_valid(text: Column, fields: Column) -> Column:
    return F.coalesce(text.rlike(FILM_LINE_SHAPE) & (F.get(fields, 0).try_cast("long") >= 1), F.lit(False))


def _film_reason(text: Column, fields: Column, valid: Column) -> Column:
    flags = F.slice(fields, 6, GENRE_FLAG_COUNT)
    return (F.when(valid, F.lit(None).cast("string"))
            .when(text == "", F.lit("empty"))
            .when(F.size(fields) != FILM_FIELD_COUNT, F.lit("field_count"))
            .when(~F.forall(flags, lambda x: x.isin("0", "1")), F.lit("bad_flag"))
            .otherwise(F.lit("bad_id")))


def _film_columns(fields: Column, lookup: Sequence[tuple[int, str]]) -> list[Column]:
    flags = F.slice(fields, 6, GENRE_FLAG_COUNT)
    return [F.get(fields, 0).try_cast("long").alias("item_id"),
            F.get(fields, 1).alias("title"), F.get(fields, 2).alias("release_date"),
            F.get(fields, 3).alias("video_release_date"), F.get(fields, 4).alias("url"),
            flags.alias("flags"),
            F.transform(genre_entries(flags, lookup), lambda e: e["genre"]).alias("genres")]


def classify_film_lines(lines: DataFrame, lookup: Sequence[tuple[int, str]]) -> DataFrame:
    """Delivered catalogue lines (each once) with parsed fields and ``reason`` (null when valid).

    Valid: exactly 24 pipe-separated fields, a non-empty all-digit id >= 1,
    and every one of the 19 flags exactly '0' or '1'. Text fields are kept
    exactly as delivered.
    """
    staged = _staged(lines, "|")
    staged = staged.withColumn("_valid", _film_valid(F.col("_text"), F.col("_fields")))
    return staged.select("file_name", "line_no", "line", "received_at",
                         _film_reason(F.col("_text"), F.col("_fields"), F.col("_valid")).alias("reason"),
                         *_film_columns(F.col("_fields"), lookup))


def parse_film_lines(lines: DataFrame, lookup: Sequence[tuple[int, str]]) -> DataFrame:
    """Typed catalogue rows with genre names from the valid delivered lines."""
    staged = _staged(lines, "|")
    return (staged.where(_film_valid(F.col("_text"), F.col("_fields")))
            .select("file_name", "line_no", *_film_columns(F.col("_fields"), lookup), "received_at"))


def film_line_rejects(lines: DataFrame, lookup: Sequence[tuple[int, str]]) -> DataFrame:
    staged = _staged(lines, "|")
    invalid = staged.where(~_film_valid(F.col("_text"), F.col("_fields")))
    return invalid.select("file_name", "line_no", "line",
                          _film_reason(F.col("_text"), F.col("_fields"), F.lit(False)).alias("reason"),
                          "received_at")


def _viewer_valid(text: Column, fields: Column) -> Column:
    return F.coalesce(text.rlike(VIEWER_LINE_SHAPE) & (F.get(fields, 0).try_cast("long") >= 1), F.lit(False))


def _viewer_reason(text: Column, fields: Column, valid: Column) -> Column:
    return (F.when(valid, F.lit(None).cast("string"))
            .when(text == "", F.lit("empty"))
            .when(F.size(fields) != 5, F.lit("field_count"))
            .when(~F.coalesce(F.get(fields, 1).rlike(r"\A[0-9]{1,3}\z"), F.lit(False)), F.lit("bad_age"))
            .otherwise(F.lit("bad_id")))


def _viewer_columns(fields: Column) -> list[Column]:
    return [F.get(fields, 0).try_cast("long").alias("user_id"), F.get(fields, 1).try_cast("int").alias("age"),
            F.get(fields, 2).alias("gender"), F.get(fields, 3).alias("occupation"),
            F.get(fields, 4).alias("zip_code")]


def classify_viewer_lines(lines: DataFrame) -> DataFrame:
    """Delivered viewer lines (each once) with parsed fields and ``reason`` (null when valid).

    Valid: exactly 5 pipe-separated fields, a non-empty all-digit id >= 1 and
    an age of one to three digits. Gender, occupation and zip code are kept
    exactly as delivered.
    """
    staged = _staged(lines, "|")
    staged = staged.withColumn("_valid", _viewer_valid(F.col("_text"), F.col("_fields")))
    return staged.select("file_name", "line_no", "line", "received_at",
                         _viewer_reason(F.col("_text"), F.col("_fields"), F.col("_valid")).alias("reason"),
                         *_viewer_columns(F.col("_fields")))


def parse_viewer_lines(lines: DataFrame) -> DataFrame:
    """Typed viewer rows from the valid delivered lines."""
    staged = _staged(lines, "|")
    return (staged.where(_viewer_valid(F.col("_text"), F.col("_fields")))
            .select("file_name", "line_no", *_viewer_columns(F.col("_fields")), "received_at"))


def viewer_line_rejects(lines: DataFrame) -> DataFrame:
    staged = _staged(lines, "|")
    invalid = staged.where(~_viewer_valid(F.col("_text"), F.col("_fields")))
    return invalid.select("file_name", "line_no", "line",
                          _viewer_reason(F.col("_text"), F.col("_fields"), F.lit(False)).alias("reason"),
                          "received_at")
