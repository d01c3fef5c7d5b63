"""Recommendations tested on ratings that were held out.

The model sorts raters by taste: the genre that they rate most beyond its usual share. Each
taste has one list of films, ordered by how often its raters rate them, with the overall
counts as prior. A rater with n films in the base set finds the k best others among the first
n + k films of their list, so the work grows with the ratings and not with raters times films.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.operators.joins import spread_join
from reelmetrics.operators.positions import bucketed_positions
from reelmetrics.operators.ranking import top_k_per_group
from reelmetrics.plans.splits import holdout_split
from reelmetrics.schemas import GENRE_FLAG_COUNT
from reelmetrics.session import checkpoint_dir

EVERYONE = -1
# Overall ratings that count as much as a taste's own, and the excess of ratings that shows a taste.
PRIOR_ROWS = 2000.0
LEAST_EXCESS = 3.0


@dataclass
class TasteModel:
    """``tastes``: the taste of each rater who has one; ``lists``: the films of each taste with their ``place``, from 1."""

    tastes: DataFrame
    lists: DataFrame

    def save(self, path: str) -> None:
        self.tastes.write.parquet(f"{path.rstrip('/')}/tastes")
        self.lists.write.parquet(f"{path.rstrip('/')}/lists")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TasteModel:
        return cls(*(spark.read.parquet(f"{path.rstrip('/')}/{part}") for part in ("tastes", "lists")))

    def recommend(self, base: DataFrame, raters: DataFrame, k: int = 10) -> DataFrame:
        """The best k films of each of ``raters`` that ``base`` has no rating of theirs for: user_id, rank, item_id."""
        seen = base.select("user_id", "item_id").distinct().join(raters, "user_id", "left_semi")
        reach = (raters.join(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "user_id", "left").join(self.tastes, "user_id", "left")
                 .select("user_id", F.coalesce("taste", F.lit(EVERYONE)).alias("taste"),
                         F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("n", F.lit(0)) + k)).alias("place")))
        # Every rater reads the first places of a list, so those rows are spread over many tasks.
        films = spread_join(reach, self.lists, ["taste", "place"], "user_id").join(seen, ["user_id", "item_id"], "left_anti")
        return top_k_per_group(films, ["user_id"], [F.asc("place")], k).select("user_id", F.col("rank").cast("int").alias("rank"), "item_id")


def _placed(scores: DataFrame) -> DataFrame:
    """Number the films of each taste by falling ``score``, then by id; buckets of like scores are sorted apart."""
    rows = scores.withColumn("_minus", -F.col("score"))
    return bucketed_positions(rows, ["taste"], ["_minus", "item_id"], -F.floor(F.log2("score") * 16), pos_col="place").select("taste", "place", "item_id")


def fit_plain_model(base: DataFrame, films: DataFrame) -> TasteModel:
    """One list for all raters: the catalogued films by their number of ratings."""
    counts = base.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("score"))
    lists = _placed(counts.join(films.select("item_id").distinct(), "item_id", "left_semi").withColumn("taste", F.lit(EVERYONE)))
    return TasteModel(base.select("user_id", F.lit(EVERYONE).alias("taste")).where(F.lit(False)), lists)


def fit_taste_model(base: DataFrame, films: DataFrame) -> TasteModel:
    """Learn raters' tastes and the films of each taste from the rows of ``base`` alone, whatever their stars."""
    checkpoint_dir(base.sparkSession)
    genres = films.select("item_id", F.filter(F.transform("flags", lambda flag, i: F.when(flag == "1", i)), lambda i: i.isNotNull()).alias("genres"))
    genres = genres.dropDuplicates(["item_id"])
    counts = base.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    tagged = spread_join(counts, genres, ["item_id"], "user_id").select("user_id", "n", F.explode("genres").alias("taste"))
    by_rater = tagged.groupBy("user_id", "taste").agg(F.sum("n").alias("n")).checkpoint()
    shares = by_rater.groupBy("taste").agg(F.sum("n").alias("all_n"))
    total = shares.agg(F.sum("all_n")).first()[0] or 1
    # One row for each genre.
    excess = (by_rater.join(by_rater.groupBy("user_id").agg(F.sum("n").alias("rater_n")), "user_id").join(F.broadcast(shares), "taste")
              .withColumn("excess", F.col("n") - F.col("rater_n") * F.col("all_n") / total))
    tastes = (excess.where(F.col("excess") >= LEAST_EXCESS).groupBy("user_id")
              .agg(F.max(F.struct("excess", F.col("taste").alias("genre"))).alias("best")).select("user_id", F.col("best.genre").alias("taste")).checkpoint())
    rated = counts.join(tastes, "user_id", "left").groupBy("item_id", F.coalesce("taste", F.lit(EVERYONE)).alias("taste")).agg(F.sum("n").alias("n"))
    per_film = rated.groupBy("item_id").agg(F.sum("n").alias("all_n")).join(films.select("item_id").distinct(), "item_id", "left_semi").checkpoint()
    rows = per_film.agg(F.sum("all_n")).first()[0] or 1
    grid = per_film.withColumn("taste", F.explode(F.array(*map(F.lit, range(EVERYONE, GENRE_FLAG_COUNT)))))
    scores = (grid.join(rated, ["item_id", "taste"], "left")
              .select("taste", "item_id", (F.coalesce("n", F.lit(0)) + PRIOR_ROWS * F.col("all_n") / rows).alias("score")))
    return TasteModel(tastes, _placed(scores))


def evaluate_recommendations(ratings: DataFrame, films: DataFrame, k: int = 10, model_dir: str | None = None) -> DataFrame:
    """The k best films for every rater with held-out ratings, and whether the rater has a held-out rating of each.

    The first ten ratings of each rater, by ``seq``, are held out; the model learns from the others. Films
    that are not in the catalogue, that nobody else has rated, or that the rater has rated in the base set are not
    recommended. Returns user_id, rank, item_id and hit. With ``model_dir``, a new folder, the fitted model is saved
    there for ``TasteModel.load``.
    """
    base, test = _split(ratings)
    model = fit_taste_model(base, films)
    if model_dir:
        model.save(model_dir)
        model = TasteModel.load(ratings.sparkSession, model_dir)
    return _judged(model, base, test, k)


def _split(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    checkpoint_dir(ratings.sparkSession)
    split = holdout_split(ratings, 1, 10, max_test=0).select("user_id", "item_id", "split").checkpoint()
    return tuple(split.where(F.col("split") == part).drop("split") for part in ("base", "test"))


def _judged(model: TasteModel, base: DataFrame, test: DataFrame, k: int) -> DataFrame:
    held_out = test.distinct().withColumn("hit", F.lit(True))
    listed = model.recommend(base, test.select("user_id").distinct(), k)
    return listed.join(held_out, ["user_id", "item_id"], "left").select("user_id", "rank", "item_id", F.coalesce("hit", F.lit(False)).alias("hit"))


def recommendation_quality(ratings: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """Hits of the taste model and of the plain list of most rated films, per recommended and per held-out film.

    Returns model ('taste' or 'plain'), hits, per_recommended and per_held_out; the shares are null without rows to divide by.
    """
    base, test = _split(ratings)
    held_out = test.distinct().count()
    judged = None
    for name, fit in (("taste", fit_taste_model), ("plain", fit_plain_model)):
        rows = _judged(fit(base, films), base, test, k).withColumn("model", F.lit(name))
        judged = rows if judged is None else judged.unionByName(rows)
    hits = F.sum(F.col("hit").cast("long"))
    return judged.groupBy("model").agg(hits.alias("hits"), (hits / F.count(F.lit(1))).alias("per_recommended"),
                                       F.try_divide(hits, F.lit(held_out)).alias("per_held_out"))
