"""Fingerprints: estimates against exact similarities, and texts that must have equal ones."""

import random

from pyspark.sql import functions as F

from reelmetrics.llm.fingerprints import as_text, fingerprint, likeness


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_the_shared_shingles(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        words = [f"w{rng.randrange(10**6)}" for _ in range((6, 30, 150, 1200)[i % 4])]
        kept = rng.randrange(len(words) + 1)
        rows.append((" ".join(words), " ".join(words[:kept] + [f"v{rng.randrange(10**6)}" for _ in words[kept:]])))
    got = spark.createDataFrame(rows, "a string, b string").select("a", "b", likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect()
    errors = []
    for r in got:
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
    assert len(errors) == 300 and max(map(abs, errors)) < 0.15
    assert abs(sum(errors) / 300) < 0.01 and sum(e * e for e in errors) / 300 < 0.035**2


def test_odd_texts(spark):
    rows = [(0, None, ""), (1, None, "x"), (2, "one two", " one\ttwo\n"), (3, "one two", "two one"), (4, "same " * 30_000, "same " * 9), (5, "x" * 100_000, "x" * 100_000)]
    got = spark.createDataFrame(rows, "i int, a string, b string").select(
        "i", *(as_text(fingerprint(c)).alias(c) for c in "ab"), likeness(fingerprint("a"), fingerprint("b")).alias("near")).orderBy("i").collect()
    assert [len(r.a) for r in got] == [0, 0, 256, 256, 256, 256]
    assert [r.a == r.b for r in got] == [True, False, True, False, True, True]
    assert [r.near for r in got if r.i != 3] == [1, 0, 1, 1, 1]
    assert got[3].near < 0.15


def test_no_python_in_the_plan(spark):
    plan = spark.range(1).select(fingerprint(F.lit("a b")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
