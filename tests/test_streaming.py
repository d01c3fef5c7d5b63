"""Streaming jobs: several micro-batches, a stop and restart, re-delivered files and replayed batches
end in the same state as the batch queries over everything delivered."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelmetrics.plans.reports import last_genres_by_user, top_films
from reelmetrics.sources import deliveries
from reelmetrics.streaming import deliveries as streams
from tests.frames import assert_same_rows, spark_rows

SCHEMA = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string()),
                    ("received_at", pa.timestamp("us", tz="UTC"))])


def _land(folder, frames):
    """Write each frame as its own file, with increasing modification times (the arrival order)."""
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    for n, frame in enumerate(frames):
        path = os.path.join(folder, f"delivery-{n:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(frame, schema=SCHEMA, preserve_index=False), path)
        os.utime(path, (base + n, base + n))


def _deliveries(table_path):
    lines = pd.read_parquet(table_path)
    lines["received_at"] = pd.to_datetime(lines["received_at"], utc=True)
    groups = [g for _, g in sorted(lines.groupby("received_at"), key=lambda kv: kv[0])]
    # Made-up re-delivery: the third file arrives again an hour after the tenth, unchanged.
    again = groups[2].copy()
    again["received_at"] = groups[9]["received_at"].iloc[0] + dt.timedelta(hours=1)
    # Made-up double logging: the first rows of the fifth file are logged twice.
    groups[4] = pd.concat([groups[4], groups[4].head(5)])
    return groups[:10] + [again] + groups[10:]


@pytest.fixture(scope="module")
def landing(tmp_path_factory, odd_dir):
    groups = _deliveries(os.path.join(odd_dir, "rating_lines.parquet"))
    folder = str(tmp_path_factory.mktemp("landing"))
    return folder, groups


def _stream_in_two_runs(spark, folder, groups, handler, out):
    _land(folder, groups[:12])
    streams.run_stream(streams.line_stream(spark, folder, max_files_per_trigger=4), handler,
                       f"{out}/checkpoint").awaitTermination()
    _land(folder, groups)
    streams.run_stream(streams.line_stream(spark, folder, max_files_per_trigger=3), handler,
                       f"{out}/checkpoint").awaitTermination()


def _all_lines(spark, groups):
    frame = pd.concat(groups)
    return spark.createDataFrame(frame, "file_name string, line_no bigint, line string, received_at timestamp")


def test_rating_ingest_over_batches_and_a_restart(spark, landing, tmp_path, odd_dir):
    folder, groups = landing
    out = str(tmp_path / "ingest")
    _stream_in_two_runs(spark, str(tmp_path / "in"), groups, streams.rating_ingest_handler(out), out)
    assert len(streams.committed_batches(spark, f"{out}/ratings")) > 3
    expected = deliveries.parse_rating_lines(_all_lines(spark, groups))
    assert_same_rows(spark_rows(streams.ingested_ratings(spark, out)), spark_rows(expected))
    rejects = streams.read_batches(spark, f"{out}/rejects", streams.REJECTS_SCHEMA)
    assert_same_rows(spark_rows(rejects), spark_rows(deliveries.rating_line_rejects(_all_lines(spark, groups))))


def test_a_replayed_batch_rewrites_the_same_output(spark, tmp_path, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/rating_lines.parquet")
    out = str(tmp_path / "replay")
    handler = streams.rating_ingest_handler(out)
    first, second = lines.where("line_no % 2 = 0"), lines
    handler(first, 0)
    handler(second, 1)
    before = spark_rows(streams.ingested_ratings(spark, out))
    handler(second, 1)  # the same batch again, as after a failure before its commit
    assert_same_rows(spark_rows(streams.ingested_ratings(spark, out)), before)
    assert_same_rows(before, spark_rows(deliveries.parse_rating_lines(lines)))


def test_a_batch_opens_few_ledger_folders_and_still_knows_every_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MERGED", 3)
    root = str(tmp_path / "ledger")
    # Made-up lines: batch n brings line n of one file. Batch 4 never came.
    rows = [("ratings-01.data", n, f"line {n}", dt.datetime(2020, 1, 1) + dt.timedelta(hours=n)) for n in range(15)]
    schema = "file_name string, line_no bigint, line string, received_at timestamp"
    for n in range(14):
        if n != 4:
            assert streams.new_lines(spark.createDataFrame(rows[n:n + 1], schema), n, root).count() == 1
    folders = streams.ledger_folders(spark, root, 14)
    assert [f.removeprefix(root) for f in folders] == [
        "/batch_id=13", "/batch_id=12", "/merged/batches=3/first=9", "/merged/batches=9/first=0"]
    for _ in range(2):  # the second time as after a failure
        assert {r.line_no for r in streams.new_lines(spark.createDataFrame(rows, schema), 14, root).collect()} == {4, 14}
