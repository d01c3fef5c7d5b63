"""The ranked reports: best and most-rated films and genres, overall and per group.

Every report has the same shape: aggregate ratings to (group, candidate)
sums and counts, then keep the k best candidates of each group under a total
order. Aggregation happens before joins wherever the grouping allows it:
film-keyed reports aggregate per film first, demographic reports aggregate
per (segment, film) right after attaching the viewer, and title- and
genre-keyed results are rolled up from those partial sums.

Means are sum / count in double precision, ranked unrounded. Strings compare
by their UTF-8 bytes, so 'unknown' sorts after 'Western'.

Film-keyed reports (``top_films``, ``top_films_by_genre``,
``top_films_by_year``) keep namesake films apart; title-keyed reports (age,
gender, occupation, release year and genre) merge them.

``legacy=True`` switches to legacy definitions kept for users who need earlier
numbers unchanged: the gender and occupation film reports rank by each other's
metric (best-rated by count, most-discussed by mean), the
genres-by-occupation report groups by gender, and release years are
characters 7-10 of the date (a decade fragment such as '-199').
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.columns import lacks_legacy_year
from reelmetrics.operators.joins import spread_join
from reelmetrics.operators.ranking import spread_rows, top_k, top_k_of_many_groups, top_k_per_group
from reelmetrics.operators.stats import population_stddev, rating_stats, roll_up_many, roll_up_stats
from reelmetrics.plans.inputs import explode_genres, film_catalog, rating_rows, viewer_rows
from reelmetrics.session import checkpoint_dir

BY_MEAN = "mean"
BY_COUNT = "count"


@dataclass
class ReportInputs:
    """Shared intermediate results of one run over ratings, films, genres and viewers.

    Each property is built once, so running several reports from one
    ``ReportInputs`` reuses the same aggregates (and, within one plan, the
    same shuffles).
    """

    ratings: DataFrame
    films: DataFrame
    genres: DataFrame | None = None
    viewers: DataFrame | None = None
    legacy: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def rating_rows(self) -> DataFrame:
        return self._get("rating_rows", lambda: rating_rows(self.ratings))

    @property
    def size(self) -> int:
        """The number of ratings, from which large steps take their number of tasks."""
        return self._get("size", self.ratings.count)

    @property
    def catalog(self) -> DataFrame:
        return self._get("catalog", lambda: film_catalog(self.films, self.genres, legacy_year=self.legacy))

    @property
    def item_stats(self) -> DataFrame:
        """rating_sum, rating_count, avg_rating per film id (all rated ids)."""
        return self._get("item_stats", lambda: rating_stats(
            self.rating_rows.select("item_id", "rating"), ["item_id"]))

    @property
    def viewer_rows(self) -> DataFrame:
        if self.viewers is None:
            raise ValueError("this report needs the viewers table")
        return self._get("viewer_rows", lambda: viewer_rows(self.viewers))

    def with_genres(self, rows: DataFrame) -> DataFrame:
        """Rating rows with the genre entries of their film; a film with a large share of all ratings is spread over tasks."""
        return spread_join(rows, self.catalog.select("item_id", "genre_entries"), ["item_id"], "user_id", rows=self.size)

    def with_legacy_years(self) -> ReportInputs:
        """The same inputs with legacy year labels, without the films whose date is too short for one."""
        films = self.films.where(~lacks_legacy_year(F.col("release_date")))
        return self._get("with_legacy_years", lambda: ReportInputs(
            self.ratings, films, self.genres, self.viewers, True, {"item_stats": self.item_stats}))

    def segment_stats(self, segments: Sequence[str]) -> DataFrame:
        """Sums and counts per (segments..., item_id) over ratings matched to viewer rows.

        A rating matches every distinct viewer row of its user; ratings of
        unknown users drop out.
        """
        key = "segment_stats:" + ",".join(segments)

        def build():
            viewers = self.viewer_rows.select("user_id", *segments)
            matched = self.rating_rows.select("user_id", "item_id", "rating").join(viewers, "user_id")
            return rating_stats(matched, [*segments, "item_id"]).drop("avg_rating")

        return self._get(key, build)

    @classmethod
    def from_segment_stats(cls, ratings: DataFrame, films: DataFrame, genres: DataFrame, segments: Sequence[str],
                           stats: DataFrame) -> ReportInputs:
        """Inputs whose (segments, film) totals are given instead of joined from the viewers table."""
        return cls(ratings, films, genres, _cache={"segment_stats:" + ",".join(segments): stats})

    def checkpoint_segment_stats(self, segments: Sequence[str]) -> None:
        """Materialise the (segments, film) totals once in the checkpoint folder.

        The demographic reports prune and filter these totals differently (a
        filter on the age band is pushed below the viewer join, count-only
        reports drop the rating sum), so within one plan their subtrees differ
        and Spark cannot reuse the join; reading a checkpoint instead joins the
        ratings with the viewers once. The per-film totals need no such
        step: every report reads them whole, so their shuffle is reused.

        With many films the totals are nearly as many as the ratings. So the
        ratings are dealt by rater, then by (segments, film), and the totals by
        film, each to tasks whose size does not grow with the tables.
        """
        checkpoint_dir(self.ratings.sparkSession)
        rows = spread_rows(self.rating_rows.select("user_id", "item_id", "rating"), self.size, ["user_id"])
        matched = rows.join(self.viewer_rows.select("user_id", *segments), "user_id")
        keys = [*segments, "item_id"]
        totals = rating_stats(spread_rows(matched, self.size, keys), keys).drop("avg_rating")
        self._cache["segment_stats:" + ",".join(segments)] = spread_rows(totals.checkpoint(), self.size, ["item_id"])


def _mean_order(label: str, *more: str):
    return [F.desc("avg_rating"), F.asc(label), *[F.asc(c) for c in more]]


def _count_order(label: str, *more: str):
    return [F.desc("rating_count"), F.asc(label), *[F.asc(c) for c in more]]


# ---------------------------------------------------------------------------
# Film-keyed reports: aggregate per film id, then attach the catalogue.


def top_films_from(inputs: ReportInputs, k: int = 10) -> DataFrame:
    rated = inputs.item_stats.join(inputs.catalog.select("item_id", "title"), "item_id")
    best = top_k(rated, _mean_order("title", "item_id"), k)
    return best.select("rank", "item_id", "title", "avg_rating")


def top_films(ratings: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """The k films with the highest mean rating, with that mean.

    No minimum number of ratings: one five-star rating can lead.
    """
    return top_films_from(ReportInputs(ratings, films), k)


def _films_by_genre(inputs: ReportInputs) -> DataFrame:
    cat = inputs.catalog.select("item_id", "title", "genre_entries")
    return explode_genres(inputs.item_stats.join(cat, "item_id"))


def top_films_by_genre_from(inputs: ReportInputs, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(_films_by_genre(inputs), ["genre"], _mean_order("title", "item_id"), k)
    return ranked.select("genre", "rank", "item_id", "title", "avg_rating")


def top_films_by_genre(ratings, films, genres, k: int = 5) -> DataFrame:
    """For each genre, the k films with the highest mean rating."""
    return top_films_by_genre_from(ReportInputs(ratings, films, genres), k)


def most_discussed_films_by_genre_from(inputs: ReportInputs, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(_films_by_genre(inputs), ["genre"], _count_order("title", "item_id"), k)
    return ranked.select("genre", "rank", "item_id", "title", "rating_count")


def most_discussed_films_by_genre(ratings, films, genres, k: int = 5) -> DataFrame:
    """For each genre, the k films with the most rating rows."""
    return most_discussed_films_by_genre_from(ReportInputs(ratings, films, genres), k)


def top_films_by_year_from(inputs: ReportInputs, k: int = 5) -> DataFrame:
    cat = inputs.catalog.select("item_id", "title", "release_year")
    rated = inputs.item_stats.join(cat, "item_id")
    ranked = top_k_per_group(rated, ["release_year"], _mean_order("title", "item_id"), k)
    return ranked.select("release_year", "rank", "item_id", "title", "avg_rating")


def top_films_by_year(ratings, films, k: int = 5, legacy: bool = False) -> DataFrame:
    """For each release year ('unknown' included), the k films with the highest mean."""
    return top_films_by_year_from(ReportInputs(ratings, films, legacy=legacy), k)


def top_films_by_year_legacy(ratings: DataFrame, films: DataFrame, k: int = 5) -> DataFrame:
    """For each legacy year label, the k films with the highest mean; see ``films_without_legacy_year``."""
    ranked = top_films_by_year_from(ReportInputs(ratings, films).with_legacy_years(), k)
    return ranked.withColumnRenamed("release_year", "year_label")


def films_without_legacy_year(films: DataFrame) -> DataFrame:
    """The films that reports by legacy year leave out, with the date that is too short."""
    return films.where(lacks_legacy_year(F.col("release_date"))).select("item_id", "release_date").distinct()


def top_films_min_count(ratings, films, k: int = 10, m: int = 50) -> DataFrame:
    """The k films with the highest mean among films with at least m rating rows."""
    inputs = ReportInputs(ratings, films)
    qualified = inputs.item_stats.where(F.col("rating_count") >= m)
    rated = qualified.join(inputs.catalog.select("item_id", "title"), "item_id")
    best = top_k(rated, _mean_order("title", "item_id"), k)
    return best.select("rank", "item_id", "title", "avg_rating", "rating_count")


def polarizing_films(ratings, films, k: int = 10, m: int = 50) -> DataFrame:
    """The k films with the widest spread of ratings (population standard
    deviation) among films with at least m rating rows; ties by item_id."""
    rows = rating_rows(ratings).select("item_id", F.col("rating").cast("long").alias("r"))
    moments = (rows.groupBy("item_id")
               .agg(F.count(F.lit(1)).alias("rating_count"),
                    F.sum("r").alias("s"),
                    F.sum(F.col("r") * F.col("r")).alias("q"))
               .where(F.col("rating_count") >= m)
               .select("item_id", "rating_count",
                       (F.col("s").cast("double") / F.col("rating_count").cast("double")).alias("avg_rating"),
                       population_stddev(F.col("rating_count"), F.col("s"), F.col("q")).alias("rating_stddev")))
    titled = moments.join(film_catalog(films).select("item_id", "title"), "item_id")
    best = top_k(titled, [F.desc("rating_stddev"), F.asc("item_id")], k)
    return best.select("rank", "item_id", "title", "rating_stddev", "avg_rating", "rating_count")


# ---------------------------------------------------------------------------
# Rater-keyed reports.


def top_genres_by_user_from(inputs: ReportInputs, k: int = 5) -> DataFrame:
    rows = inputs.rating_rows.select("user_id", "item_id", "rating")
    tagged = inputs.with_genres(rows).select("user_id", "rating", "genre_entries")
    stats = rating_stats(explode_genres(spread_rows(tagged, inputs.size, ["user_id"])), ["user_id", "genre"])
    ranked = top_k_per_group(stats, ["user_id"], [F.desc("avg_rating"), F.asc("genre")], k)
    return ranked.select("user_id", "rank", "genre", "avg_rating")


def top_genres_by_user(ratings, films, genres, k: int = 5) -> DataFrame:
    """For each rater, the k genres with the highest mean of their ratings.

    A rating counts at full weight once for each genre of its film; raters
    need not appear in the viewers table.
    """
    return top_genres_by_user_from(ReportInputs(ratings, films, genres), k)


def last_genres_by_user_from(inputs: ReportInputs, k: int = 3) -> DataFrame:
    rows = inputs.ratings.where(F.col("ts").isNotNull()).select("user_id", "item_id", "ts")
    tagged = inputs.with_genres(rows).withColumn("_part", F.pmod(F.xxhash64("item_id", "ts"), F.lit(256)))
    expanded = explode_genres(spread_rows(tagged, inputs.size, ["user_id", "_part"]))
    ranked = top_k_of_many_groups(expanded, ["user_id"], "_part",
                                  [F.desc("ts"), F.asc("item_id"), F.asc("genre_id")], k, inputs.size)
    return ranked.select("user_id", "rank", "genre", "item_id", "ts")


def last_genres_by_user(ratings, films, genres, k: int = 3) -> DataFrame:
    """For each rater, the genres of their k newest (rating, genre) entries.

    The cut comes after expanding genres: one film can fill every place and a
    genre can repeat. Any rating value counts; rows without a time do not.
    """
    return last_genres_by_user_from(ReportInputs(ratings, films, genres), k)


# ---------------------------------------------------------------------------
# Demographic reports: attach viewers, aggregate per (segment, film), roll up.


def _titles_by_segment(inputs: ReportInputs, segment: str, stats: DataFrame | None = None) -> DataFrame:
    stats = inputs.segment_stats([segment]) if stats is None else stats
    if segment == "age_band":
        stats = stats.where(F.col("age_band").isNotNull())
    titled = stats.join(inputs.catalog.select("item_id", "title"), "item_id")
    return roll_up_many(titled, [segment, "item_id", "title"], [segment, "title"], inputs.size)


def _genres_by_segment(inputs: ReportInputs, segment: str, stats: DataFrame | None = None) -> DataFrame:
    stats = inputs.segment_stats([segment]) if stats is None else stats
    if segment == "age_band":
        stats = stats.where(F.col("age_band").isNotNull())
    tagged = explode_genres(stats.join(inputs.catalog.select("item_id", "genre_entries"), "item_id"))
    return roll_up_stats(tagged, [segment, "genre"])


def films_by_segment_from(inputs: ReportInputs, segment: str, by: str, k: int = 5,
                          stats: DataFrame | None = None) -> DataFrame:
    per_title = _titles_by_segment(inputs, segment, stats)
    order = _mean_order("title") if by == BY_MEAN else _count_order("title")
    ranked = top_k_per_group(per_title, [segment], order, k)
    return ranked.select(segment, "rank", "title", "avg_rating", "rating_count")


def genres_by_segment_from(inputs: ReportInputs, segment: str, by: str, k: int = 5,
                           stats: DataFrame | None = None) -> DataFrame:
    per_genre = _genres_by_segment(inputs, segment, stats)
    if by == BY_MEAN:
        ranked = top_k_per_group(per_genre, [segment], _mean_order("genre"), k)
        return ranked.select(segment, "rank", "genre", "avg_rating", "rating_count")
    ranked = top_k_per_group(per_genre, [segment], _count_order("genre"), k)
    return ranked.select(segment, "rank", "genre", "rating_count")


def top_films_by_age(ratings, films, viewers, k: int = 5) -> DataFrame:
    """For each age band of raters, the k titles with the highest mean rating."""
    return films_by_segment_from(ReportInputs(ratings, films, None, viewers), "age_band", BY_MEAN, k)


def _swap(by: str, legacy: bool) -> str:
    if not legacy:
        return by
    return BY_COUNT if by == BY_MEAN else BY_MEAN


def top_films_by_gender(ratings, films, viewers, k: int = 5, legacy: bool = False) -> DataFrame:
    """For each gender value as stored, the k titles with the highest mean rating."""
    return films_by_segment_from(ReportInputs(ratings, films, None, viewers), "gender", _swap(BY_MEAN, legacy), k)


def most_discussed_films_by_gender(ratings, films, viewers, k: int = 5, legacy: bool = False) -> DataFrame:
    """For each gender value as stored, the k titles with the most rating rows."""
    return films_by_segment_from(ReportInputs(ratings, films, None, viewers), "gender", _swap(BY_COUNT, legacy), k)


def top_films_by_occupation(ratings, films, viewers, k: int = 5, legacy: bool = False) -> DataFrame:
    """For each occupation as stored, the k titles with the highest mean rating."""
    return films_by_segment_from(ReportInputs(ratings, films, None, viewers), "occupation",
                                 _swap(BY_MEAN, legacy), k)


def most_discussed_films_by_occupation(ratings, films, viewers, k: int = 5, legacy: bool = False) -> DataFrame:
    """For each occupation as stored, the k titles with the most rating rows."""
    return films_by_segment_from(ReportInputs(ratings, films, None, viewers), "occupation",
                                 _swap(BY_COUNT, legacy), k)


def most_discussed_genres_by_gender(ratings, films, genres, viewers, k: int = 5) -> DataFrame:
    """For each gender value as stored, the k genres with the most rating rows."""
    return genres_by_segment_from(ReportInputs(ratings, films, genres, viewers), "gender", BY_COUNT, k)


def most_discussed_genres_by_occupation(ratings, films, genres, viewers, k: int = 5,
                                        legacy: bool = False) -> DataFrame:
    """For each occupation as stored, the k genres with the most rating rows."""
    inputs = ReportInputs(ratings, films, genres, viewers)
    if legacy:
        by_gender = genres_by_segment_from(inputs, "gender", BY_COUNT, k)
        return by_gender.withColumnRenamed("gender", "occupation")
    return genres_by_segment_from(inputs, "occupation", BY_COUNT, k)


def top_genres_by_age_band(ratings, films, genres, viewers, k: int = 5) -> DataFrame:
    """For each age band of raters, the k genres with the highest mean rating."""
    return genres_by_segment_from(ReportInputs(ratings, films, genres, viewers), "age_band", BY_MEAN, k)


# ---------------------------------------------------------------------------
# Release year and genre.


def top_films_by_year_genre_from(inputs: ReportInputs, k: int = 5) -> DataFrame:
    cat = inputs.catalog.select("item_id", "title", "release_year", "genre_entries")
    tagged = explode_genres(inputs.item_stats.join(cat, "item_id"))
    labelled = tagged.withColumn("year_genre", F.concat_ws(" ", "release_year", "genre"))
    per_title = roll_up_stats(labelled, ["year_genre", "title"])
    ranked = top_k_per_group(per_title, ["year_genre"], _mean_order("title"), k)
    return ranked.select("year_genre", "rank", "title", "avg_rating", "rating_count")


def top_films_by_year_genre(ratings, films, genres, k: int = 5, legacy: bool = False) -> DataFrame:
    """For each '<release year> <genre>' label, the k titles with the highest mean.

    Films are aggregated first, then their sums and counts are added up per
    title within a label, so namesakes with the same label merge.
    """
    return top_films_by_year_genre_from(ReportInputs(ratings, films, genres, legacy=legacy), k)
