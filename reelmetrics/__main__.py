"""Command line: run one query over a data folder and show or write its result.

    python -m reelmetrics list
    python -m reelmetrics top_films /data/ratings-warehouse
    python -m reelmetrics all_reports /data/ratings-warehouse --out /data/out/all_reports --format parquet
    python -m reelmetrics write_reports /data/ratings-warehouse --out /data/out/reports --format json
    python -m reelmetrics write_split_sets /data/ratings-warehouse --out /data/out/splits
    python -m reelmetrics top_films /data/warehouse --ratings u.data --films u.item --viewers u.user --encoding ISO-8859-1

The last form first makes the tables of a new data folder from the three text files; later
runs name the folder alone. The commands that write several tables are those of ``WRITERS``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelmetrics import jobs
from reelmetrics.plans import batch, refresh, release, splits, text_files
from reelmetrics.session import build_session
from reelmetrics.sources.tables import RatingsWarehouse
from reelmetrics.streaming.deliveries import run_rating_ingest


def _write_release(w: RatingsWarehouse, out: str, fmt: str, options: dict[str, str]) -> None:
    release.write_release(release.release_dataset(w.ratings, w.films, w.viewers), w.genres, w.occupations, out)


def _refresh(w: RatingsWarehouse, out: str, fmt: str, options: dict[str, str]) -> None:
    # Tables written by an earlier refresh also say which delivered line each rating came from.
    ratings = w.spark.read.parquet(w.path("ratings"))
    refresh.refresh_reports(ratings, w.films, w.viewers, w.genres, w.rating_lines, w.film_lines, w.viewer_lines, out).show()


# Commands that write several tables: (tables, output folder, format, writer options).
WRITERS = {
    "write_reports": lambda w, out, fmt, options: batch.write_all_reports(w.ratings, w.films, w.genres, w.viewers, out, fmt, options=options),
    "write_legacy_reports":
        lambda w, out, fmt, options: batch.write_all_reports(w.ratings, w.films, w.genres, w.viewers, out, fmt, options=options, legacy=True),
    "write_split_sets": lambda w, out, fmt, options: splits.write_split_sets(splits.split_sets_from_files(w.rating_lines), out, fmt=fmt),
    "write_release": _write_release,
    "apply_deliveries": _refresh,
    "ingest_ratings": lambda w, out, fmt, options: run_rating_ingest(w.spark, w.data_dir, out, "rating_lines*.parquet"),
}


def _queries() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelmetrics")
    parser.add_argument("query", help=f"query name, 'list', or one of {', '.join(WRITERS)}")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="writer format (parquet, json, csv, ...)")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                        help="option of the writer; {collection} stands for a report's collection")
    for kind in ("ratings", "films", "viewers"):
        parser.add_argument(f"--{kind}", help=f"text files of {kind} to make the tables in data_dir from")
    parser.add_argument("--encoding", default="UTF-8", help="encoding of the text files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    queries = _queries()
    if args.query == "list":
        print("\n".join(sorted(queries)))
        return 0
    if not args.data_dir:
        parser.error("data_dir is required")
    texts = (args.ratings, args.films, args.viewers)
    if any(texts) and not all(texts):
        parser.error("--ratings, --films and --viewers go together")
    if not all("=" in option for option in args.option):
        parser.error("--option takes NAME=VALUE")
    options = dict(option.split("=", 1) for option in args.option)
    if args.query not in queries and args.query not in WRITERS:
        parser.error(f"unknown query {args.query!r}; try 'list'")
    if args.query in WRITERS and not args.out:
        parser.error(f"--out is required for {args.query}")
    spark = build_session(args.master)
    if all(texts):
        text_files.import_text_files(spark, *texts, args.data_dir, args.encoding)
    if args.query in WRITERS:
        WRITERS[args.query](RatingsWarehouse(spark, args.data_dir), args.out, args.format, options)
        return 0
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).options(**options).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
