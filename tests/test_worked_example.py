"""A small made-up catalogue, viewer list and rating file, read through the text
readers, with every report's expected lists worked out by hand."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmetrics.operators.ranking import ranked_lists
from reelmetrics.plans import reports, splits
from reelmetrics.schemas import DEFAULT_GENRES
from reelmetrics.sources import text

# Made-up films: 3 and 4 share a title; 5 has a leading quote, a one-digit day and
# four genres; 6 has no date; 7 has no genre and a non-ASCII title; 8 has no ratings.
ITEMS = """\
1|Alpha|01-Jan-1995|||0|1|0|0|0|1|0|0|0|0|0|0|0|0|0|0|0|0|0
2|Beta|15-Mar-1994|||0|0|0|0|0|0|0|0|1|0|0|0|0|0|0|0|0|0|0
3|Twin|01-Jan-1997|||0|0|0|0|0|0|0|0|1|0|0|0|0|0|0|0|0|0|0
4|Twin|01-Jan-1997|||0|0|0|0|0|0|0|0|1|0|0|0|0|0|0|0|0|0|0
5|"Q", The|4-Feb-1971|||0|1|0|0|0|0|0|0|0|0|0|0|0|0|0|1|1|1|0
6|Undated||||1|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0
7|Café|09-Sep-1988|||0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0
8|Unrated|01-Jan-1990|||0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|1
"""

# Made-up viewers on band boundaries and both sides of the catch-all band.
USERS = """\
1|10|F|student|01234
2|20|M|writer|A1B2C
3|21|M|writer|99999
4|0|F|none|00000
5|95|F|retired|11111
"""

# Made-up ratings: user 9 and film 99 are unknown; user 3 rates film 1 twice.
RATINGS = [(1, 1, 5, 100), (2, 1, 3, 110), (3, 1, 3, 120), (1, 2, 4, 130), (2, 3, 5, 140), (3, 4, 1, 150),
           (2, 2, 2, 160), (1, 5, 3, 170), (3, 6, 5, 180), (4, 7, 4, 190), (5, 2, 1, 200), (9, 1, 4, 210),
           (2, 99, 5, 220), (3, 1, 4, 230)]

Q = '"Q", The'
EXPECTED = {
    "top_films_by_genre": {"Action": ["Alpha", Q], "Comedy": ["Alpha"], "Drama": ["Twin", "Beta", "Twin"],
                           "Sci-Fi": [Q], "Thriller": [Q], "War": [Q], "unknown": ["Undated"]},
    "top_genres_by_user": {"1": ["Comedy", "Action", "Drama", "Sci-Fi", "Thriller"], "2": ["Drama", "Action", "Comedy"],
                           "3": ["unknown", "Action", "Comedy", "Drama"], "5": ["Drama"], "9": ["Action", "Comedy"]},
    "top_films_by_age": {"0-10": ["Alpha", "Beta", Q], "10-20": ["Twin", "Alpha", "Beta"],
                         "20-30": ["Undated", "Alpha", "Twin"], "80-90": ["Café", "Beta"]},
    "top_films_by_gender": {"F": ["Alpha", "Café", Q, "Beta"], "M": ["Undated", "Alpha", "Twin", "Beta"]},
    "most_discussed_films_by_gender": {"F": ["Beta", Q, "Alpha", "Café"], "M": ["Alpha", "Twin", "Beta", "Undated"]},
    "top_films_by_occupation": {"none": ["Café"], "retired": ["Beta"], "student": ["Alpha", "Beta", Q],
                                "writer": ["Undated", "Alpha", "Twin", "Beta"]},
    "most_discussed_films_by_occupation": {"none": ["Café"], "retired": ["Beta"], "student": [Q, "Alpha", "Beta"],
                                           "writer": ["Alpha", "Twin", "Beta", "Undated"]},
    "top_films_by_year_genre": {"1971 Action": [Q], "1971 Sci-Fi": [Q], "1971 Thriller": [Q], "1971 War": [Q],
                                "1994 Drama": ["Beta"], "1995 Action": ["Alpha"], "1995 Comedy": ["Alpha"],
                                "1997 Drama": ["Twin"], "unknown unknown": ["Undated"]},
    "most_discussed_genres_by_gender": {"F": ["Action", "Drama", "Comedy", "Sci-Fi", "Thriller"],
                                        "M": ["Action", "Comedy", "Drama", "unknown"]},
    "most_discussed_genres_by_occupation": {"retired": ["Drama"], "student": ["Action", "Comedy", "Drama", "Sci-Fi",
                                                                              "Thriller"],
                                            "writer": ["Action", "Comedy", "Drama", "unknown"]},
    "top_films_by_year": {"1971": [Q], "1988": ["Café"], "1994": ["Beta"], "1995": ["Alpha"], "1997": ["Twin", "Twin"],
                          "unknown": ["Undated"]},
    "last_genres_by_user": {"1": ["Action", "Sci-Fi", "Thriller"], "2": ["Drama", "Drama", "Action"],
                            "3": ["Action", "Comedy", "unknown"], "5": ["Drama"], "9": ["Action", "Comedy"]},
}
LEGACY = {
    "top_films_by_year_genre": {"-199 Action": ["Alpha"], "-199 Comedy": ["Alpha"], "-199 Drama": ["Twin", "Beta"],
                                "1971 Action": [Q], "1971 Sci-Fi": [Q], "1971 Thriller": [Q], "1971 War": [Q],
                                "unknown unknown": ["Undated"]},
    "top_films_by_year": {"-198": ["Café"], "-199": ["Twin", "Alpha", "Beta", "Twin"], "1971": [Q],
                          "unknown": ["Undated"]},
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("example"))
    with open(os.path.join(folder, "films.txt"), "w", encoding="utf-8") as fh:
        fh.write(ITEMS)
    with open(os.path.join(folder, "viewers.txt"), "w", encoding="utf-8") as fh:
        fh.write(USERS)
    with open(os.path.join(folder, "ratings.txt"), "w", encoding="utf-8") as fh:
        fh.write("".join("\t".join(map(str, r)) + "\n" for r in RATINGS))
    films = text.read_films_text(spark, os.path.join(folder, "films.txt"))
    viewers = text.read_viewers_text(spark, os.path.join(folder, "viewers.txt"))
    # The line number is the seq; times increase down the file.
    ratings = (text.read_ratings_text(spark, os.path.join(folder, "ratings.txt"))
               .withColumn("seq", F.row_number().over(Window.orderBy("ts")).cast("long")))
    genres = spark.createDataFrame(list(enumerate(DEFAULT_GENRES)), "genre_id int, genre string")
    return ratings, films, viewers, genres


def _lists(df, group, label):
    return {str(r[0]): list(r[1]) for r in ranked_lists(df, group, label).collect()}


def _run(name, tables, legacy=False):
    ratings, films, viewers, genres = tables
    fn = getattr(reports, name)
    args = {"ratings": ratings, "films": films, "viewers": viewers, "genres": genres}
    params = [p for p in fn.__code__.co_varnames[:fn.__code__.co_argcount] if p in args]
    kwargs = {"legacy": True} if legacy else {}
    return fn(*[args[p] for p in params], **kwargs)


GROUPS = {"top_films_by_genre": ("genre", "title"), "top_genres_by_user": ("user_id", "genre"),
          "top_films_by_age": ("age_band", "title"), "top_films_by_gender": ("gender", "title"),
          "most_discussed_films_by_gender": ("gender", "title"), "top_films_by_occupation": ("occupation", "title"),
          "most_discussed_films_by_occupation": ("occupation", "title"),
          "top_films_by_year_genre": ("year_genre", "title"),
          "most_discussed_genres_by_gender": ("gender", "genre"),
          "most_discussed_genres_by_occupation": ("occupation", "genre"),
          "top_films_by_year": ("release_year", "title"), "last_genres_by_user": ("user_id", "genre")}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_lists(spark, tables, name):
    group, label = GROUPS[name]
    assert _lists(_run(name, tables), group, label) == EXPECTED[name]


def test_top_films(spark, tables):
    got = [(r.title, round(r.avg_rating, 6)) for r in _run("top_films", tables).orderBy("rank").collect()]
    assert got == [("Twin", 5.0), ("Undated", 5.0), ("Café", 4.0), ("Alpha", 3.8), (Q, 3.0),
                   ("Beta", round(7 / 3, 6)), ("Twin", 1.0)]


@pytest.mark.parametrize("name", sorted(LEGACY))
def test_legacy_year_labels(spark, tables, name):
    group, label = GROUPS[name]
    assert _lists(_run(name, tables, legacy=True), group, label) == LEGACY[name]


def test_legacy_metric_swaps(spark, tables):
    def lists(name, legacy):
        group, label = GROUPS[name]
        return _lists(_run(name, tables, legacy), group, label)
    assert lists("top_films_by_gender", True) == lists("most_discussed_films_by_gender", False)
    assert lists("most_discussed_films_by_gender", True) == lists("top_films_by_gender", False)
    assert lists("top_films_by_occupation", True) == lists("most_discussed_films_by_occupation", False)
    assert lists("most_discussed_genres_by_occupation", True) == lists("most_discussed_genres_by_gender", False)


def test_splits_follow_line_order(spark, tables):
    ratings = tables[0]
    folds = {r.seq: r.fold for r in splits.kfold_split(ratings, k=5).collect()}
    assert [folds[s] for s in range(1, 15)] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 5, 5]
    def test_seqs(start, stop, cap):
        return sorted(r.seq for r in splits.holdout_split(ratings, start, stop, cap).collect() if r.split == "test")
    assert test_seqs(1, 1, 0) == [1, 2, 3, 10, 11, 12]
    assert test_seqs(2, 3, 0) == [4, 5, 6, 7, 8, 9]
    assert test_seqs(2, 3, 4) == [4, 5, 6, 7]


def test_short_dates_stop_the_legacy_year_job(spark, tables):
    ratings, films, viewers, genres = tables
    short = films.withColumn("release_date", F.lit("1994"))
    with pytest.raises(Exception):
        reports.top_films_by_year(ratings, short, legacy=True).collect()
