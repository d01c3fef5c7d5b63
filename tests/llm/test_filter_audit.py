"""The filter audit against filters that are really applied, order by order."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reelmetrics.llm.filter_audit import audit_filters, audit_text_filters

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS = "doc_id long, text string, source string, part string, digest string, quality int"


def applied(documents, labels):
    """Apply all five filters to lists of rows, in all 120 orders."""
    first, told, parts, want = {}, {}, {}, {}
    for doc_id, text, *_ in sorted(documents):
        first.setdefault(text or "", doc_id)
    for doc_id, quality, toxic in labels:
        told.setdefault(doc_id, []).append((quality or 0, toxic or 0))
    for doc_id, text, source, *_ in documents:
        text = text or ""
        words = re.findall(WORD, text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc_id}
        good, toxic = map(max, zip(*told.get(doc_id, [(0, 0)]), strict=True))
        parts.setdefault(source or "", []).append(({k for k, v in tests.items() if v}, good, toxic))
    for part, rows in parts.items():
        total, steps = Counter(), {}
        for order in permutations("ABCDE"):
            alive = rows
            for step, name in enumerate(order, 1):
                gone, alive = [r for r in alive if name in r[0]], [r for r in alive if name not in r[0]]
                total[name] += len(gone)
                steps["".join(order), step] = (len(alive), len(gone), sum(name in r[0] for r in rows) - len(gone),
                                               sum(r[0] == {name} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone))
        want.update({(part, *k): (*v, total[k[0][k[1] - 1]]) for k, v in steps.items()})
    return want


def told(result):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in result.collect()}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that fail different sets of filters, with copies across sources, nulls and a very long text."""
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", " \n", plain, plain, plain + " #", "LOUD " * 60, "same " * 80, "Short & sweet", plain.upper(), "x" * 50_000, "a b " * 40_000, plain]
    return [(i, text, ("a", "b", None, "")[i % 4], "clash", "clash", 7) for i, text in enumerate(texts * 3)]


def test_matches_applied_filters(spark, rows):
    labels = [(0, 1, 0), (3, 1, 1), (4, 1, 0), (4, 0, 1), (5, None, 1), (8, 0, None), (999, 1, 1)]
    got = audit_text_filters(spark.createDataFrame(rows, DOCUMENTS).repartition(4),
                             spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert told(got) == applied(rows, labels)


def test_empty_tables_and_null_parts(spark, rows):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_text_filters(spark.createDataFrame([], DOCUMENTS), labels).collect() == []
    numbers = spark.createDataFrame([(None, 1), (None, None), ("p", 5)], "part string, x int")
    got = audit_filters(numbers, {"L": F.col("x") > 3, "S": F.col("x") < 3})
    assert told(got) == {(None, "LS", 1): (2, 0, 0, 0, 0), (None, "LS", 2): (1, 1, 0, 1, 2), (None, "SL", 1): (1, 1, 0, 1, 2), (None, "SL", 2): (1, 0, 0, 0, 0),
                         ("p", "LS", 1): (0, 1, 0, 1, 2), ("p", "LS", 2): (0, 0, 0, 0, 0), ("p", "SL", 1): (1, 0, 0, 0, 0), ("p", "SL", 2): (0, 1, 0, 1, 2)}


def test_filters_need_short_names(spark):
    with pytest.raises(ValueError):
        audit_filters(spark.range(1).withColumn("part", F.lit("p")), {"long": F.lit(True)})
