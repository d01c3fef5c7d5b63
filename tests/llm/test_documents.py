"""Document operators against brute force, on small invented texts with odd rows among them."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmetrics.llm.components import components
from reelmetrics.llm.contamination import find_items
from reelmetrics.llm.lines import drop_shared_lines
from reelmetrics.llm.mixing import mix, mixed_documents, source_sizes, split_quotas, weighted_targets
from reelmetrics.llm.sharding import kd_shards
from reelmetrics.llm.similar import similar_documents
from reelmetrics.llm.substrings import drop_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"
WHITE = " \t\n\x0b\f\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def invented():
    """Made-up texts: random words, copies, near copies, shared passages and lines, and empty, null and very long texts."""
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = text(30), "  A Line that many Documents share "
    texts = [None, "", " \n\t ", "one", "one", "one two three", text(30_000)]
    for i in range(60):
        body = text(rng.randint(5, 300))
        if i % 5 == 0:
            body = f"{body} {passage}\n{line}\nend {i}"
        if i % 7 == 0:
            body += f"\n{line.lower()}\n\n" + "same " * 50
        texts.append(body)
        if i % 6 == 0:
            texts.append(body)
        if i % 4 == 0:
            changed = body.split(" ")
            changed[len(changed) // 2] = "changed"
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    return [(3 * i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), len(t or ""), "extra", "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(documents, rows, nothing):
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(documents, cells=1 << 20).collect()}
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        own, gone = words(text), set()
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        want[doc_id] = " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)
    assert got == want
    assert any(n for _, _, n in want.values())
    assert drop_repeated_passages(nothing, cells=1 << 20).collect() == []


def test_a_full_sketch_loses_no_passage(documents):
    exact, crowded = (sorted(drop_repeated_passages(documents, cells=n).collect()) for n in (1 << 22, 1 << 10))
    assert exact == crowded


def test_similar_documents(documents, rows, nothing):
    sets = {}
    for doc_id, text, *_ in rows:
        own = words(text)
        sets[doc_id] = {tuple(own[i:i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())
    links, label = Counter(), {i: i for i in sets}
    pairs = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    for pair in pairs:
        links.update(pair)
    got = {r.doc_id: (r.class_id, r.links) for r in similar_documents(documents).collect()}
    assert got == {i: (label[i], links[i]) for i in sets}
    assert similar_documents(nothing).collect() == []


def test_similar_documents_in_a_group_of_several_chunks(spark):
    rng = random.Random(1)
    base = [f"x{i}" for i in range(100)]
    texts = []
    for i in range(600):
        own = list(base)
        own[rng.randrange(100)] = f"y{i}"
        texts.append((i, " ".join(own)))
    got = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    sets = [{tuple(t.split()[i:i + 5]) for i in range(96)} for _, t in texts]
    for row in got[:20]:
        own = sets[row.doc_id]
        assert (row.class_id, row.links) == (0, sum(len(own & x) >= 0.8 * len(own | x) for x in sets) - 1)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (300, 300), (None, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(101), 0), 200: 200, 201: 200}


def test_shared_lines(documents, rows, nothing):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))

    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    want = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        want[doc_id] = "\n".join(stay), len(lines), len(lines) - len(stay)
    for batches in (1, 5):
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(documents, batches=batches).collect()} == want
    assert any(n for _, _, n in want.values())
    assert drop_shared_lines(nothing).collect() == []


def test_equal_texts_share_a_shard(spark):
    rng = random.Random(8)
    texts = [f"text {i} " + "x" * rng.randrange(300) for i in range(900)]
    rows = [(i, rng.choice(texts) if i % 3 else f"single {i} " + "y" * rng.randrange(300), rng.choice(["en", "de", None]), f"s{rng.randrange(9)}") for i in range(6000)]
    rows += [(6000 + i, "a text with more copies than a shard holds", "en", f"s{i % 9}") for i in range(12_000)]
    got = kd_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=8).collect()
    shards, held = {}, Counter()
    text = {i: t for i, t, *_ in rows}
    for r in got:
        shards.setdefault(text[r.doc_id], set()).add(r.shard)
        held[r.shard] += r.size
    assert [t for t, found in shards.items() if len(found) > 1] == ["a text with more copies than a shard holds"]
    assert max(held.values()) < 1.02 * min(held.values())


def test_shards_have_equal_bytes_and_gapless_slots(spark, nothing):
    rows = [(i, f"{i:04}" + "x" * (i % 86), "en", f"s{i % 4}") for i in range(2000)] + [(5000, None, None, None)]
    got = kd_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=6).collect()
    held, size = {}, Counter()
    for r in got:
        held.setdefault(r.shard, []).append(r.slot)
        size[r.shard] += r["size"]
    assert len(got) == len(rows) and set(held) == set(range(6))
    assert all(sorted(slots) == list(range(len(slots))) for slots in held.values())
    assert max(size.values()) - min(size.values()) <= 4 * 91
    assert {(r.doc_id, r.text_crc32) for r in got} == {(i, zlib.crc32((t or "").encode())) for i, t, *_ in rows}
    assert kd_shards(nothing, shards=4).collect() == []


def test_targets_reshare_what_exceeds_a_source():
    assert weighted_targets([10, 100, 100], [3, 1, 2], 140, 2) == [20, 40, 80]
    assert weighted_targets([], [], 0, 2) == []


def test_mixture_takes_its_targets(documents, rows, nothing):
    sizes = source_sizes(documents)
    assert [s for s, _ in sizes] == ["a", "b", None]
    total = sum(n for _, n in sizes)
    targets = weighted_targets([n for _, n in sizes], [3, 1, 2], 1.5 * total, 2)
    mixture = mix(documents, sizes, targets, shards=5)
    taken, source = Counter(), {r[0]: r[3] for r in rows}
    for r in mixture.select("doc_id", "size", "uses").collect():
        assert [x["pass"] for x in r["uses"]] in ([], [0], [0, 1])
        assert all(0 < x["n_words"] <= r["size"] and 0 <= x["shard"] < 5 for x in r["uses"])
        taken[source[r.doc_id]] += sum(x["n_words"] for x in r["uses"])
    assert all(abs(taken[s] - t) <= 1 for (s, _), t in zip(sizes, targets, strict=True))
    told = mixed_documents(mixture)
    assert told.columns == documents.columns
    assert told.select(F.sum(F.size(F.regexp_extract_all("text", F.lit(r"(\S+)"))))).first()[0] == sum(taken.values())
    assert mix(nothing, source_sizes(nothing), []).collect() == []


def test_shards_draw_the_blocks_that_the_tree_deals_them(spark):
    import numpy as np

    lengths = {"a": 7, "b": 3, None: 5}
    rows = [(i, " ".join(["word"] * lengths[s]), s) for i, s in enumerate(["a", "b", None] * 1000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    sizes = source_sizes(documents)
    targets = [1.5 * n for _, n in sizes]
    mixture = mix(documents, sizes, targets, shards=6, seed=2, blocks=500)
    block = -(-int(sum(targets)) // 500)
    quotas = split_quotas(np.array([-(-int(t) // block) for t in targets]), 6, np.random.default_rng(2))
    uses = [(r.source, x) for r in mixture.select("document.source", "uses").collect() for x in r.uses]
    for i, (source, _) in enumerate(sizes):
        drawn = {(x["shard"], x["block"]) for s, x in uses if s == source}
        assert [sum(shard == k for shard, _ in drawn) for k in range(6)] == quotas[:, i].tolist()
        assert len({b for _, b in drawn}) == len(drawn)
        repeats = Counter(x["shard"] for s, x in uses if s == source and x["pass"] == 1)
        assert len(repeats) == 6 and min(repeats.values()) > 30
    order = {(r.doc_id, x["pass"]): (x["shard"], x["place"]) for r in mixture.select("doc_id", "uses").collect() for x in r.uses}
    assert [r.doc_id for r in mixed_documents(mixture).collect()] == [i for i, _ in sorted(order, key=order.get)]


def test_quotas_are_split_exactly():
    import numpy as np

    quotas = np.array([5, 0, 900, 44])
    dealt = split_quotas(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (7, 4) and (dealt.sum(0) == quotas).all() and np.ptp(dealt.sum(1)) <= 2


def test_benchmark_items_inside_long_documents(spark, documents, rows, nothing):
    long = next(words(t) for _, t, *_ in rows if t and len(t) > 100_000)
    items = [(f"i{n}", " ".join(long[at:at + n])) for n, at in ((6, 100), (20, 5000), (33, 9999), (120, 20_000))]
    items += [("short", "one two"), ("none", None), ("other", "words that no document has at all"), ("i6", items[0][1])]
    got = Counter((r.doc_id, r.item_id) for r in find_items(documents, spark.createDataFrame(items, "item_id string, text string")).collect())
    split = [(doc_id, words(text)) for doc_id, text, *_ in rows]
    runs = lambda own, n: {tuple(own[i:i + n]) for i in range(len(own) - n + 1)}
    want = Counter()
    for n in range(1, 6):
        known = [(i, runs(words(t), n)) for i, t in items if min(5, len(words(t))) == n]
        for doc_id, text in split if known else []:
            own = runs(text, n)
            want.update((doc_id, i) for i, s in known if len(s & own) >= 0.8 * len(s))
    assert got == want and len(want) >= 4
    assert find_items(nothing, spark.createDataFrame(items, "item_id string, text string")).collect() == []
    assert find_items(documents, spark.createDataFrame([], "item_id string, text string")).collect() == []


def test_very_short_benchmark_items(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(200))) for i in range(300)]
    items = [(f"{i} {n}", " ".join(text.split()[at:at + n])) for i, text in rows for n, at in ((1, 7), (4, 0), (5, 0), (5, 90), (6, 195 - 1))]
    items.append(("same", " ".join(["again"] * 100)))
    rows.append((300, "once and " + "again " * 120 + " ".join(f"z{k}" for k in range(400))))
    got = Counter((r.doc_id, r.item_id) for r in find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")).collect())
    assert got == Counter((int(i.split()[0]) if i != "same" else 300, i) for i, _ in items)


def test_kept_words_have_the_digest_of_their_text(spark, documents):
    row = drop_repeated_passages(documents, cells=1 << 20).withColumn("digest", F.sha2("text", 256)).first()
    assert row.digest == hashlib.sha256(row.text.encode()).hexdigest()


def test_passages_of_documents_without_id(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(None, f"{passage} own {passage}"), (7, f"{passage} seven"), (None, "few words")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_passages(documents, cells=1 << 20).collect()) == ["few words", "own", f"{passage} seven"]
    alone = drop_repeated_passages(documents.where("doc_id is null"), cells=1 << 20)
    assert sorted(r.text for r in alone.collect()) == ["few words", f"{passage} own"]


def test_shards_of_the_pipeline_keep_repeated_rows(spark):
    from corpus_pipeline import assign_shards

    rows = [(i // 3, f"text {i // 3}", "en", "a", 6, "extra") for i in range(90)] + [(None, None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    got = assign_shards(spark, docs, "").collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(rows)
    assert len({(r["shard"], r["slot"]) for r in got}) == len(rows)


def test_mixture_of_the_pipeline_keeps_every_document(spark, nothing):
    """Also with null and empty texts, a null source and columns named like the mixture's own."""
    from corpus_pipeline import mix_sources

    texts = ["one two  three", "", None, "four\nfive", "six " * 40]
    rows = [(i, texts[i % 5], "en", ["a", "b", None][i % 3], 6, f"size {i}", "shard") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string, use string")
    mixed = mix_sources(spark, docs, "")
    got = mixed.collect()
    assert mixed.columns == docs.columns and set(rows) <= {tuple(r) for r in got}
    assert max(Counter(r.doc_id for r in got).values()) == 2
    total = sum(len(words(r[1])) for r in rows)
    assert abs(sum(len(words(r.text)) for r in got) - 1.5 * total) <= 3
    assert mix_sources(spark, nothing, "").collect() == []
