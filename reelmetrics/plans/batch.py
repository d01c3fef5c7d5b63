"""All thirteen reports in one job, and the documents they are saved as.

``all_reports`` builds every report from one set of shared inputs: the per-film
statistics feed the four film-keyed reports, and a single join of ratings with
viewers, aggregated per (age band, gender, occupation, film), feeds all seven
demographic reports. The demographic totals are checkpointed once, so the
ratings meet the viewers once however the reports prune and filter them; the
writer also persists the shared aggregates across its thirteen writes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.ranking import ranked_lists
from reelmetrics.plans import reports
from reelmetrics.plans.reports import BY_COUNT, BY_MEAN, ReportInputs
from reelmetrics.sinks.writers import write_ranked_lists, write_table, write_text_lines, write_top_films

DEMOGRAPHICS = ["age_band", "gender", "occupation"]


@dataclass(frozen=True)
class ReportSpec:
    """One report: how to build it and how its documents are named."""

    name: str
    build: Callable[[ReportInputs], DataFrame]
    group: str | None
    label: str
    collection: str
    key_field: str
    values_field: str


def _demographic(inputs: ReportInputs) -> DataFrame:
    return inputs.segment_stats(DEMOGRAPHICS)


def _films_by(segment: str, by: str):
    return lambda i: reports.films_by_segment_from(i, segment, by, 5, _demographic(i))


def _genres_by(segment: str, by: str):
    return lambda i: reports.genres_by_segment_from(i, segment, by, 5, _demographic(i))


# The thirteen reports in run order, with the collection each is saved to and
# the two field names of its documents, as the stored collections name them.
REPORTS: tuple[ReportSpec, ...] = (
    ReportSpec("top_films", lambda i: reports.top_films_from(i, 10), None, "title",
               "totalTopFilm", "film title", "rating"),
    ReportSpec("top_films_by_genre", lambda i: reports.top_films_by_genre_from(i, 5), "genre", "title",
               "topFilmByGenre", "genre", "topFilms"),
    ReportSpec("top_genres_by_user", lambda i: reports.top_genres_by_user_from(i, 5), "user_id", "genre",
               "topGenreByUser", "user", "topFilms"),
    ReportSpec("top_films_by_age", _films_by("age_band", BY_MEAN), "age_band", "title",
               "topFilmByAge", "age", "topFilms"),
    ReportSpec("top_films_by_gender", _films_by("gender", BY_MEAN), "gender", "title",
               "topFilmByGender", "gender", "topFilms"),
    ReportSpec("most_discussed_films_by_gender", _films_by("gender", BY_COUNT), "gender", "title",
               "mostDiscussedFilmByGender", "gender", "mostDiscussedFilms"),
    ReportSpec("top_films_by_occupation", _films_by("occupation", BY_MEAN), "occupation", "title",
               "topFilmByOccupation", "occupation", "topFilms"),
    ReportSpec("most_discussed_films_by_occupation", _films_by("occupation", BY_COUNT), "occupation", "title",
               "mostDiscussedFilmByOccupation", "occupation", "mostDiscussedFilms"),
    ReportSpec("top_films_by_year_genre", lambda i: reports.top_films_by_year_genre_from(i, 5), "year_genre",
               "title", "topFilmByYearByGenre", "release date and genre", "topFilms"),
    ReportSpec("most_discussed_genres_by_gender", _genres_by("gender", BY_COUNT), "gender", "genre",
               "topGenresByDiscussedByUser", "gender", "genres"),
    ReportSpec("most_discussed_genres_by_occupation", _genres_by("occupation", BY_COUNT), "occupation", "genre",
               "topGenresByDiscussedByOccupation", "occupation", "genres"),
    ReportSpec("top_films_by_year", lambda i: reports.top_films_by_year_from(i, 5), "release_year", "title",
               "topFilmsByYear", "year", "films"),
    ReportSpec("last_genres_by_user", lambda i: reports.last_genres_by_user_from(i, 3), "user_id", "genre",
               "lastGenreByUser", "user", "genres"),
)


# What the legacy collections hold instead: film reports with each other's metric,
# genres by occupation grouped by gender, and legacy year labels.
LEGACY_BUILDS = {
    "top_films_by_gender": _films_by("gender", BY_COUNT),
    "most_discussed_films_by_gender": _films_by("gender", BY_MEAN),
    "top_films_by_occupation": _films_by("occupation", BY_COUNT),
    "most_discussed_films_by_occupation": _films_by("occupation", BY_MEAN),
    "top_films_by_year_genre": lambda i: reports.top_films_by_year_genre_from(i.with_legacy_years(), 5),
    "most_discussed_genres_by_occupation":
        lambda i: _genres_by("gender", BY_COUNT)(i).withColumnRenamed("gender", "occupation"),
    "top_films_by_year": lambda i: reports.top_films_by_year_from(i.with_legacy_years(), 5),
}
LEGACY_REPORTS = tuple(replace(spec, build=LEGACY_BUILDS.get(spec.name, spec.build)) for spec in REPORTS)


def _specs(legacy: bool) -> tuple[ReportSpec, ...]:
    return LEGACY_REPORTS if legacy else REPORTS


def ranked_rows(spec: ReportSpec, result: DataFrame) -> DataFrame:
    """A report's entries as (report, group_key, rank, label)."""
    key = F.col(spec.group).cast("string") if spec.group else F.lit(None).cast("string")
    return result.select(F.lit(spec.name).alias("report"), key.alias("group_key"),
                         F.col("rank").cast("int").alias("rank"), F.col(spec.label).alias("label"))


def all_reports(ratings: DataFrame, films: DataFrame, genres: DataFrame, viewers: DataFrame,
                legacy: bool = False) -> DataFrame:
    """Every ranked entry of the thirteen reports as (report, group_key, rank, label)."""
    inputs = ReportInputs(ratings, films, genres, viewers)
    inputs.checkpoint_segment_stats(DEMOGRAPHICS)
    parts = [ranked_rows(spec, spec.build(inputs)) for spec in _specs(legacy)]
    return reduce(DataFrame.unionByName, parts)


def _documents(spec: ReportSpec, result: DataFrame) -> DataFrame:
    if spec.group is None:
        return result.select(F.lit(spec.collection).alias("collection"), F.col("title").alias("key"),
                             F.array().cast("array<string>").alias("labels"),
                             F.col("avg_rating").alias("rating"), F.col("rank").cast("int").alias("doc_no"))
    # Grouped by the column that the report is ranked by, the lists are put together where the ranks were given.
    lists = ranked_lists(result, spec.group, spec.label)
    return lists.select(F.lit(spec.collection).alias("collection"), F.col(spec.group).cast("string").alias("key"),
                        F.col("labels"), F.lit(None).cast("double").alias("rating"),
                        F.lit(None).cast("int").alias("doc_no"))


def report_documents(ratings: DataFrame, films: DataFrame, genres: DataFrame, viewers: DataFrame,
                     legacy: bool = False) -> DataFrame:
    """The thirteen collections as rows (collection, key, labels, rating, doc_no).

    The overall top films become one document per film (key = title, rating
    = mean, doc_no = rank); every other report becomes one document per group
    with its labels in rank order. ``legacy`` gives the collections their
    legacy contents; films whose date is too short for a legacy year label
    are then missing from the two collections by year.
    """
    inputs = ReportInputs(ratings, films, genres, viewers)
    inputs.checkpoint_segment_stats(DEMOGRAPHICS)
    return reduce(DataFrame.unionByName, [_documents(spec, spec.build(inputs)) for spec in _specs(legacy)])


def write_all_reports(ratings: DataFrame, films: DataFrame, genres: DataFrame, viewers: DataFrame,
                      out_dir: str, fmt: str = "json", mode: str = "overwrite",
                      options: dict[str, str] | None = None, legacy: bool = False) -> list[str]:
    """Compute the thirteen reports once and write each to ``<out_dir>/<collection>``.

    Each collection is replaced as a whole (``mode='overwrite'``), so a rerun,
    or a restart after a stop, leaves every collection holding its report
    exactly once. ``fmt`` and ``options`` pass through to the DataFrame
    writer, so a document-store connector can be used in place of files. A
    ``{collection}`` in an option's value stands for the name of the report's
    collection, for connectors that take it from an option.
    Shared aggregates are persisted for the duration of the writes. With
    ``legacy`` the films without a legacy year label go to ``<out_dir>/filmsWithoutYear``.
    """
    inputs = ReportInputs(ratings, films, genres, viewers)
    shared = [inputs.catalog, inputs.item_stats, _demographic(inputs)]
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        for spec in _specs(legacy):
            result = spec.build(inputs)
            path = f"{out_dir.rstrip('/')}/{spec.collection}"
            own = {name: value.replace("{collection}", spec.collection) for name, value in (options or {}).items()}
            if spec.group is None:
                written.append(write_top_films(result, path, fmt, mode, own, spec.key_field, spec.values_field))
            else:
                written.append(write_ranked_lists(result, spec.group, spec.label, path, spec.key_field,
                                                  spec.values_field, fmt, mode, own))
        if legacy:
            written.append(write_table(reports.films_without_legacy_year(films), f"{out_dir.rstrip('/')}/filmsWithoutYear", fmt, mode))
    finally:
        for df in shared:
            df.unpersist()
    return written


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The entries of two ``all_reports`` results whose label differs, or that only one of them has."""
    both = before.withColumn("after", F.lit(False)).unionByName(after.withColumn("after", F.lit(True)))
    labels = both.groupBy("report", "group_key", "rank").agg(
        F.max(F.when(~F.col("after"), F.col("label"))).alias("old_label"),
        F.max(F.when(F.col("after"), F.col("label"))).alias("new_label"))
    return labels.where(~F.col("old_label").eqNullSafe(F.col("new_label")))


def top_genres_by_user_text(ratings: DataFrame, films: DataFrame, genres: DataFrame, k: int = 5) -> DataFrame:
    """One text line per rater: '(<user_id>,[<genre>, <genre>, ...])' in rank order."""
    ranked = reports.top_genres_by_user(ratings, films, genres, k)
    lists = ranked_lists(ranked, "user_id", "genre")
    return lists.select(F.format_string("(%s,[%s])", F.col("user_id").cast("string"),
                                        F.array_join("labels", ", ")).alias("value"))


def write_top_genres_by_user_text(ratings: DataFrame, films: DataFrame, genres: DataFrame, out_dir: str,
                                  k: int = 5) -> str:
    """Write each rater's top genres as '(user,[genre, ...])' lines to a plain text folder."""
    return write_text_lines(top_genres_by_user_text(ratings, films, genres, k), out_dir)
