"""One entry point per query: ``job(spark, data_dir) -> DataFrame``.

Each job loads the tables it needs from ``data_dir`` (one Parquet file or
folder per table) and returns the lazy result; the caller decides whether to
collect, show or write it. Parameters take their documented defaults; call
the functions in ``reelmetrics.plans`` directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.functions.columns import genre_lookup
from reelmetrics.plans import (
    analytics, approx, batch, bursts, dimensions, ingest, models, past_attributes, quality, recommendations, refresh, release,
    reports, sampling, similarity, splits, text_files,
)
from reelmetrics.plans import catalogue_duplicates as double_entries
from reelmetrics.sources import deliveries
from reelmetrics.streaming import deliveries as streams
from reelmetrics.sources.tables import RatingsWarehouse


def _wh(spark: SparkSession, data_dir: str) -> RatingsWarehouse:
    return RatingsWarehouse(spark, data_dir)


# Ranked reports ------------------------------------------------------------

def top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_films(w.ratings, w.films)


def top_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_films_by_genre(w.ratings, w.films, w.genres)


def top_genres_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_genres_by_user(w.ratings, w.films, w.genres)


def top_films_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_films_by_age(w.ratings, w.films, w.viewers)


def top_films_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_films_by_gender(w.ratings, w.films, w.viewers)


def most_discussed_films_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.most_discussed_films_by_gender(w.ratings, w.films, w.viewers)


def top_films_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_films_by_occupation(w.ratings, w.films, w.viewers)


def most_discussed_films_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.most_discussed_films_by_occupation(w.ratings, w.films, w.viewers)


def top_films_by_year_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_films_by_year_genre(w.ratings, w.films, w.genres)


def most_discussed_genres_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.most_discussed_genres_by_gender(w.ratings, w.films, w.genres, w.viewers)


def most_discussed_genres_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.most_discussed_genres_by_occupation(w.ratings, w.films, w.genres, w.viewers)


def top_films_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_films_by_year(w.ratings, w.films)


def last_genres_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.last_genres_by_user(w.ratings, w.films, w.genres)


def most_discussed_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.most_discussed_films_by_genre(w.ratings, w.films, w.genres)


def top_genres_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_genres_by_age_band(w.ratings, w.films, w.genres, w.viewers)


def top_films_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_films_min_count(w.ratings, w.films)


def polarizing_films(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.polarizing_films(w.ratings, w.films)


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return batch.all_reports(w.ratings, w.films, w.genres, w.viewers)


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return batch.report_documents(w.ratings, w.films, w.genres, w.viewers)


def reports_from_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return text_files.reports_from_lines(w.rating_lines, w.film_lines, w.viewer_lines, w.genres)


def legacy_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return batch.report_documents(w.ratings, w.films, w.genres, w.viewers, legacy=True)


def top_films_by_year_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return reports.top_films_by_year_legacy(w.ratings, w.films)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return refresh.refresh_reports(w.ratings, w.films, w.viewers, w.genres, w.rating_lines, w.film_lines, w.viewer_lines)


def reports_by_attributes_at_rating_time(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return past_attributes.reports_by_attributes_at_rating_time(w.ratings, w.films, w.genres, w.viewers, w.rating_lines, w.viewer_lines)


def top_genres_by_user_text(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return batch.top_genres_by_user_text(w.ratings, w.films, w.genres)


# Dimensions ----------------------------------------------------------------

def film_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return dimensions.film_dimension(w.films, w.genres)


def film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return dimensions.film_genres(w.films, w.genres)


def viewer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.viewer_dimension(_wh(spark, data_dir).viewers)


# Descriptive statistics ----------------------------------------------------

def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.item_rating_stats(_wh(spark, data_dir).ratings)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.genre_rating_stats(w.ratings, w.films, w.genres)


def monthly_film_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_film_popularity(_wh(spark, data_dir).ratings)


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.genre_monthly_trend(w.ratings, w.films, w.genres)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.user_activity_summary(_wh(spark, data_dir).ratings)


def film_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.film_rating_histogram(_wh(spark, data_dir).ratings)


def rating_year_vs_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.rating_year_vs_release_year(w.ratings, w.films)


def film_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.film_cumulative_counts(_wh(spark, data_dir).ratings)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(_wh(spark, data_dir).ratings)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.user_sessions(_wh(spark, data_dir).ratings)


def session_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_rating_drift(_wh(spark, data_dir).ratings)


def genre_share_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.genre_share_by_gender(w.ratings, w.films, w.genres, w.viewers)


def occupation_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.occupation_genre_lift(w.ratings, w.films, w.genres, w.viewers)


def age_band_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.age_band_genre_lift(w.ratings, w.films, w.genres, w.viewers)


def rating_cube_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.rating_cube_by_demographics(w.ratings, w.viewers)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analytics.genre_cooccurrence(w.films, w.genres)


# Data quality --------------------------------------------------------------

def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.validate_ratings(w.ratings, w.films, w.viewers)


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.quarantine_ratings(w.ratings, w.films, w.viewers)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_rating_per_pair(_wh(spark, data_dir).ratings)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.dangling_references(w.ratings, w.films, w.viewers)


def title_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.title_namesakes(_wh(spark, data_dir).films)


def catalogue_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_entries.catalogue_duplicates(_wh(spark, data_dir).films)


def film_catalog_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.film_catalog_issues(_wh(spark, data_dir).films)


def viewer_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.viewer_issues(w.viewers, w.occupations)


def unrated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.unrated_films(w.films, w.ratings)


def inactive_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.inactive_viewers(w.viewers, w.ratings)


# Splits --------------------------------------------------------------------

def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.kfold_split(_wh(spark, data_dir).ratings)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.holdout_split(_wh(spark, data_dir).ratings)


def split_sets_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_sets_from_files(_wh(spark, data_dir).rating_lines)


def release_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return release.release_dataset(w.ratings, w.films, w.viewers).ratings


# Deliveries ----------------------------------------------------------------

def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_rating_lines(_wh(spark, data_dir).rating_lines)


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.rating_line_rejects(_wh(spark, data_dir).rating_lines)


def parse_film_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return deliveries.parse_film_lines(w.film_lines, genre_lookup(w.genres))


def parse_viewer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_viewer_lines(_wh(spark, data_dir).viewer_lines)


def merge_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return ingest.merge_new_ratings(w.ratings, w.rating_lines)


def upsert_films(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return ingest.upsert_films(w.films, w.film_lines, w.genres)


def upsert_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return ingest.upsert_viewers(w.viewers, w.viewer_lines)


def viewer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.viewer_change_history(_wh(spark, data_dir).viewer_lines)


def late_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.late_delivery_monitor(_wh(spark, data_dir).rating_lines)


def incremental_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return ingest.incremental_item_stats(w.ratings, w.rating_lines)


# Models and similarity -----------------------------------------------------

def baseline_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.baseline_biases(_wh(spark, data_dir).ratings)


def fold_rmse_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fold_rmse_baseline(_wh(spark, data_dir).ratings)


def iterative_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.iterative_bias_fit(_wh(spark, data_dir).ratings)


def predict_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.predict_test_ratings(_wh(spark, data_dir).ratings)


def film_similarity_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.film_similarity_top_k(_wh(spark, data_dir).ratings)


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    neighbours = similarity.film_similarity_top_k(w.ratings, k=20)
    return models.recommend_films(w.ratings, w.films, neighbours)


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return recommendations.evaluate_recommendations(w.ratings, w.films)


def approx_similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.approx_similar_films(_wh(spark, data_dir).ratings)


def popularity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bursts.popularity_bursts(_wh(spark, data_dir).ratings)


def weighted_rating_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return sampling.weighted_rating_sample(w.ratings, w.viewers)


# Approximate statistics ----------------------------------------------------

def approx_distinct_raters_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_raters_by_film(_wh(spark, data_dir).ratings)


def user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.user_activity_quantiles(_wh(spark, data_dir).ratings)


def approx_heavy_hitter_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_films(_wh(spark, data_dir).ratings)


# Streaming -----------------------------------------------------------------
# Each run streams the delivered-line table of ``data_dir`` through the job's
# micro-batch handler into a new folder under the session's checkpoint folder
# and returns the state after the last batch.

def streaming_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.streaming_rating_ingest(spark, data_dir)


def streaming_daily_film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.streaming_daily_film_counts(spark, data_dir)


def streaming_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.streaming_top_films(spark, data_dir)


def streaming_last_genres_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.streaming_last_genres_by_user(spark, data_dir)


def streaming_film_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.streaming_film_upserts(spark, data_dir)
