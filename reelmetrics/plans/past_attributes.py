"""Demographic reports that count each rating under the attributes its viewer had when rating."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.columns import age_band, empty_if_null
from reelmetrics.operators.stats import rating_stats
from reelmetrics.plans.batch import DEMOGRAPHICS, REPORTS, ranked_rows
from reelmetrics.plans.ingest import merge_new_ratings, viewer_change_history
from reelmetrics.plans.inputs import rating_rows, viewer_rows
from reelmetrics.plans.reports import ReportInputs
from reelmetrics.session import checkpoint_dir

SPAN_SECONDS = 30 * 86400


def as_of(events: DataFrame, versions: DataFrame, key: str, at: str, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add ``version`` to each event: the row of ``versions`` with its ``key`` that was valid at its time, or null.

    ``at`` holds Unix seconds. A version is valid from ``valid_from`` up to, but not including, ``valid_to``; a null end is
    open, and versions of one key must not overlap. Both sides are cut into spans of time, so that a key
    with very many events is joined in many tasks. A version appears once for each span that it covers up to the last event.
    """
    last = events.agg(F.max(at)).first()[0] or 0

    def span(seconds):
        return F.floor(seconds / span_seconds).cast("long")

    start, end = F.unix_seconds("valid_from"), F.least(F.coalesce(F.unix_seconds("valid_to"), F.lit(last)), F.lit(last))
    pieces = (versions.where(start <= F.lit(last)).select(F.col(key).alias("_key"), F.struct(*versions.columns).alias("version"), "valid_from", "valid_to",
                                                         F.explode(F.sequence(span(start), F.greatest(span(start), span(end)))).alias("_piece")))
    moment = F.timestamp_seconds(at)
    found = (F.col(key) == F.col("_key")) & (F.col("_span") == F.col("_piece")) & (moment >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (moment < F.col("valid_to")))
    return events.withColumn("_span", span(F.col(at))).join(pieces, found, "left").select(*events.columns, "version")


def rated_attributes(ratings: DataFrame, viewers: DataFrame, history: DataFrame) -> DataFrame:
    """Each rating with its viewer's age band, gender and occupation at the time: item_id, rating and the three.

    A rating from before the first version in ``history``, or of a viewer without one, takes the attributes of every
    distinct row of ``viewers`` and drops if there is none. Ratings without stars or time drop.
    """
    versions = history.select("user_id", "valid_from", "valid_to", age_band(F.col("age")).alias("age_band"),
                              empty_if_null(F.col("gender")).alias("gender"), empty_if_null(F.col("occupation")).alias("occupation"))
    rows = rating_rows(ratings).where(F.col("ts").isNotNull()).select("user_id", "item_id", "rating", "ts")
    # A viewer has a handful of registered rows, so they travel as one list.
    registered = viewer_rows(viewers).groupBy("user_id").agg(F.collect_list(F.struct(*DEMOGRAPHICS)).alias("registered"))
    then = F.when(F.col("version").isNotNull(), F.array(F.struct(*(F.col(f"version.{c}").alias(c) for c in DEMOGRAPHICS)))).otherwise(F.col("registered"))
    return (as_of(rows, versions, "user_id", "ts").join(registered, "user_id", "left")
            .select("item_id", "rating", F.explode(then).alias("viewer")).select("item_id", "rating", "viewer.*"))


def reports_by_attributes_at_rating_time(ratings: DataFrame, films: DataFrame, genres: DataFrame, viewers: DataFrame,
                                         rating_lines: DataFrame, viewer_lines: DataFrame) -> DataFrame:
    """The seven demographic reports over all ratings, delivered ones included, as (report, group_key, rank, label).

    A viewer's later change of age, gender or occupation leaves earlier ratings in the group where they were. What a report
    ranks, and how ties are broken, is as in ``all_reports``.
    """
    checkpoint_dir(ratings.sparkSession)
    attributes = rated_attributes(merge_new_ratings(ratings, rating_lines), viewers, viewer_change_history(viewer_lines))
    totals = rating_stats(attributes, [*DEMOGRAPHICS, "item_id"]).drop("avg_rating").checkpoint()
    inputs = ReportInputs.from_segment_stats(ratings, films, genres, DEMOGRAPHICS, totals)
    return reduce(DataFrame.unionByName, [ranked_rows(spec, spec.build(inputs)) for spec in REPORTS if spec.group in DEMOGRAPHICS])
