"""Films that were probably entered twice under slightly different titles.

Comparing every two titles would not scale, so titles meet only where they share a piece. If at
most ``t`` edits separate two titles and the shorter one is cut into ``t + 1`` segments, one
segment has no edit and stands in the longer title too, shifted by no more than the edits allow.
The join is on such segments, so it misses no pair. A segment that many titles have is split into
parts of about ``PART_TITLES`` titles, which different tasks compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.joins import spread_join
from reelmetrics.plans.inputs import film_catalog
from reelmetrics.session import checkpoint_dir

MAX_EDITS = 2
LETTERS_AN_EDIT = 10
PART_TITLES = 1000
BLOCK = ["release_year", "numbers", "edits", "length", "segment", "piece"]


def plain_title(title: Column) -> Column:
    """Lower case, without a closing year in parentheses, words parted by one space each."""
    named = F.regexp_replace(F.lower(title), r"\([0-9]{4}\) *\z", "")
    return F.trim(F.regexp_replace(named, r"[^\p{L}\p{M}\p{Nd}]+", " "))


def _segment(rows: DataFrame) -> DataFrame:
    """Add where each of the ``edits + 1`` segments of a title of ``length`` begins, and how long it is."""
    parts = F.col("edits") + 1
    begin, end = (F.floor(F.col("length") * (F.col("segment") + i) / parts).cast("int") for i in (0, 1))
    return rows.withColumn("segment", F.explode(F.sequence(F.lit(0), "edits"))).withColumn("begin", begin).withColumn("size", end - begin)


def _segments(titles: DataFrame) -> DataFrame:
    """Every title's own segments, for each number of edits by which a title at least as long may differ."""
    edits = F.array(*(F.lit(n) for n in range(1, MAX_EDITS + 1)))
    longest = F.col("length") + F.col("edits")
    rows = (titles.withColumn("length", F.length("plain")).withColumn("edits", F.explode(edits))
            .where((longest >= LETTERS_AN_EDIT * F.col("edits"))
                   & ((F.col("edits") == MAX_EDITS) | (F.col("length") < LETTERS_AN_EDIT * (F.col("edits") + 1)))))
    return _segment(rows).withColumn("piece", F.substring("plain", F.col("begin") + 1, F.col("size"))).select(*BLOCK, "plain")


def _probes(titles: DataFrame) -> DataFrame:
    """The pieces of every title that can be a segment of a title no longer than it."""
    own = F.length("plain")
    rows = (titles.withColumn("edits", F.least(F.floor(own / LETTERS_AN_EDIT).cast("int"), F.lit(MAX_EDITS))).where("edits > 0")
            .withColumn("longer", F.explode(F.sequence(F.lit(0), "edits"))).withColumn("length", own - F.col("longer")))
    back, forth = (F.floor((F.col("edits") + sign * F.col("longer")) / 2).cast("int") for sign in (-1, 1))
    rows = _segment(rows).withColumn("at", F.explode(F.sequence(F.col("begin") - back, F.col("begin") + forth)))
    return (rows.where((F.col("at") >= 0) & (F.col("at") + F.col("size") <= own))
            .withColumn("piece", F.substring("plain", F.col("at") + 1, F.col("size"))).select(*BLOCK, F.col("plain").alias("other")))


def _close_titles(titles: DataFrame) -> DataFrame:
    """Pairs of different plain titles within the allowed distance, as (release_year, plain, other, distance)."""
    segments, probes = _segments(titles), _probes(titles)
    large = (segments.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PART_TITLES)
             .select(*BLOCK, F.ceil(F.col("n") / PART_TITLES).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    segments = spread_join(segments, large, BLOCK, "plain", "left").withColumn("part", F.pmod(F.xxhash64("plain"), parts).cast("int"))
    probes = spread_join(probes, large, BLOCK, "other", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return (segments.drop("parts").join(probes.drop("parts"), [*BLOCK, "part"]).where(F.col("plain") != F.col("other"))
            .withColumn("distance", F.levenshtein("plain", "other", MAX_EDITS))
            .where((F.col("distance") > 0) & (LETTERS_AN_EDIT * F.col("distance") <= F.greatest(F.length("plain"), F.length("other"))))
            .select("release_year", F.least("plain", "other").alias("plain"), F.greatest("plain", "other").alias("other"), "distance").distinct())


def catalogue_duplicates(films: DataFrame) -> DataFrame:
    """Pairs of films of one release year whose titles are equal or nearly so, for an editor to review.

    Case, punctuation and a closing year do not count; accents do. Titles may differ by two edits of one
    character at most, and by one for every ten characters of the longer title. Numbers must agree,
    because sequels differ in them. Films without a title take no part. Returns ``item_a`` < ``item_b``, both titles as
    stored and the ``distance``. Films with the very same title and year are all paired with each other.
    """
    checkpoint_dir(films.sparkSession)
    entries = (film_catalog(films).select("item_id", "title", "release_year", plain_title(F.col("title")).alias("plain")).distinct()
               .where((F.col("plain") != "") & F.col("item_id").isNotNull())
               .checkpoint())
    titles = entries.select("release_year", "plain", F.array_join(F.regexp_extract_all("plain", F.lit(r"\p{Nd}+"), 0), " ").alias("numbers")).distinct()
    film = F.struct("item_id", "title")
    first = entries.select("release_year", "plain", film.alias("a"))
    second = entries.select("release_year", F.col("plain").alias("other"), film.alias("b"))
    same = (first.join(second.withColumnRenamed("other", "plain"), ["release_year", "plain"])
            .where("a.item_id < b.item_id").select("a", "b", F.lit(0).alias("distance")))
    close = (_close_titles(titles).join(first, ["release_year", "plain"]).join(second, ["release_year", "other"])
             .where("a.item_id <> b.item_id").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance"))
    return same.unionByName(close).select(
        F.col("a.item_id").alias("item_a"), F.col("b.item_id").alias("item_b"),
        F.col("a.title").alias("title_a"), F.col("b.title").alias("title_b"), "distance")
