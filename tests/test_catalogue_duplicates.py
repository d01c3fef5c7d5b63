"""Double entries of the catalogue against a comparison of every two titles."""

import random
import re
import unicodedata
from itertools import combinations

import pytest

from reelmetrics.plans import catalogue_duplicates as module
from reelmetrics.plans.catalogue_duplicates import catalogue_duplicates

SCHEMA = "item_id long, title string, release_date string, flags array<string>"


def plain(title):
    kept = re.sub(r"\([0-9]{4}\) *\Z", "", (title or "").lower())
    return " ".join("".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in kept).split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(rows):
    found = set()
    for (a, title_a, date_a, _), (b, title_b, date_b, _) in combinations(sorted(set(rows), key=lambda r: r[0]), 2):
        p, q = plain(title_a), plain(title_b)
        if p and q and date_a[-4:] == date_b[-4:] and re.findall(r"\d+", p) == re.findall(r"\d+", q) and abs(len(p) - len(q)) <= 2:
            distance = edits(p, q)
            if distance <= 2 and 10 * distance <= max(len(p), len(q)):
                found.add((a, b, title_a, title_b, distance))
    return found


def changed(rng, title):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(title) + 1)
        title = title[:at] + rng.choice(["", "é", "x", " ", "7"]) + title[at + rng.randrange(2):]
    return title


@pytest.mark.parametrize("part_titles", [1000, 3])
def test_finds_exactly_the_pairs_of_a_full_comparison(spark, monkeypatch, part_titles):
    monkeypatch.setattr(module, "PART_TITLES", part_titles)
    rng = random.Random(3)
    # Made-up titles of 8 to 24 characters, around the lengths at which one and two edits become allowed.
    stems = ["".join(rng.choice("abcde ") for _ in range(n)) for n in range(8, 25) for _ in range(2)]
    titles = [changed(rng, stem) for stem in stems for _ in range(8)]
    rows = [(i, title + rng.choice(["", " (1994)", "!"]), rng.choice(["01-Jan-1994", "4-Feb-1994", "01-Jan-1995"]), "") for i, title in enumerate(titles)]
    rows += [(900, None, "01-Jan-1994", ""), (901, "?!", "01-Jan-1994", ""), (902, "...", "01-Jan-1994", ""), rows[0]]
    films = spark.createDataFrame([(*r[:3], None) for r in rows], SCHEMA)
    got = [tuple(r) for r in catalogue_duplicates(films).collect()]
    want = expected(rows)
    assert len(got) == len(set(got)) and set(got) == want
    assert {distance for *_, distance in want} == {0, 1, 2}


def test_sequels_and_other_years_are_no_duplicates(spark):
    films = spark.createDataFrame([
        (1, "The Long Road Home 2 (1994)", "01-Jan-1994", None), (2, "The Long Road Home 3 (1994)", "01-Jan-1994", None),
        (3, "the long road, home 2", "05-May-1994", None), (4, "The Long Road Home 2", "01-Jan-1995", None)], SCHEMA)
    assert [tuple(r) for r in catalogue_duplicates(films).collect()] == [(1, 3, "The Long Road Home 2 (1994)", "the long road, home 2", 0)]
    assert catalogue_duplicates(films.limit(0)).collect() == []
