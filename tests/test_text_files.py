"""The original text files: every query runs over them, and the reports equal those over tables."""

import json
from pathlib import Path

import duckdb
import pytest

from reelmetrics import __main__ as command
from reelmetrics.plans import batch
from reelmetrics.sources.tables import RatingsWarehouse
from reelmetrics.sources.text import read_lines


@pytest.fixture()
def texts(scratch):
    """Made-up files with a broken line each; the catalogue is in Latin-1 and names film 2 twice."""
    flags = lambda *on: "|".join("1" if i in on else "0" for i in range(19))
    folder = Path(scratch)
    (folder / "u.data").write_text("1\t1\t5\t100\n1\t2\t3\t101\r\n2\t2\t4\t102\n2\tx\t4\t102\n2\t1\t4\t103\n2\t1\t4\t103\n")
    (folder / "u.item").write_text(
        f"1|Café \"Noir\" (1995)|01-Jan-1995|||{flags(8)}\n2|Old name|01-Jan-1996|||{flags(5)}\n"
        f"2|New name (1996)|01-Jan-1996|||{flags(5, 8)}\nbroken\n", encoding="latin-1")
    (folder / "u.user").write_text("1|24|M|writer|85711\n2|53|F|other|94043\n3|none|F|other|1\n")
    return folder


def run(folder, query, *more):
    return command.main([query, str(folder / "tables"), *more])


def test_commands_take_the_three_text_files(spark, texts, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    files = ["--ratings", f"{texts}/u.data", "--films", f"{texts}/u.item", "--viewers", f"{texts}/u.user", "--encoding", "ISO-8859-1"]
    run(texts, "top_films", *files, "--out", f"{texts}/top", "--format", "json")
    top = [json.loads(line) for part in (texts / "top").glob("*.json") for line in part.read_text().splitlines()]
    assert [(r["title"], round(r["avg_rating"], 3)) for r in sorted(top, key=lambda r: r["rank"])] == [
        ("Café \"Noir\" (1995)", 4.333), ("New name (1996)", 3.5)]
    tables = RatingsWarehouse(spark, str(texts / "tables"))
    assert [r.seq for r in tables.ratings.orderBy("seq").collect()] == [1, 2, 3, 4, 5]
    assert [r.ts for r in tables.ratings.orderBy("seq").collect()] == [100, 101, 102, 103, 103]
    rejects = {kind: [r.line for r in spark.read.parquet(f"{texts}/tables/rejects/{kind}").collect()] for kind in ("ratings", "films", "viewers")}
    assert rejects == {"ratings": ["2\tx\t4\t102"], "films": ["broken"], "viewers": ["3|none|F|other|1"]}
    run(texts, "write_reports", "--out", f"{texts}/reports", "--format", "json")
    assert len([p for p in (texts / "reports").iterdir() if p.is_dir()]) == 13


def test_lines_are_numbered_across_the_pieces_of_a_file(spark, scratch):
    wanted = [f"line {i}" for i in range(3000)]
    (Path(scratch) / "a").write_text("\n".join(wanted) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        got = {r.line_no: r.line for r in read_lines(spark, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == dict(enumerate(wanted, 1))


def test_an_option_can_name_each_reports_collection(monkeypatch, spark, sf0001, scratch):
    seen = []
    monkeypatch.setattr(batch, "write_top_films", lambda result, path, fmt, mode, options, *names: seen.append(options))
    monkeypatch.setattr(batch, "write_ranked_lists", lambda result, group, label, path, key, values, fmt, mode, options: seen.append(options))
    w = RatingsWarehouse(spark, sf0001)
    batch.write_all_reports(w.ratings, w.films, w.genres, w.viewers, scratch, options={"collection": "{collection}", "database": "films"})
    assert {o["database"] for o in seen} == {"films"}
    assert sorted(o["collection"] for o in seen) == sorted(spec.collection for spec in batch.REPORTS)
