"""Structured Streaming jobs over delivered lines.

Delivered files land in a folder; each job reads it as a file stream and
handles every micro-batch in ``foreachBatch``:

1. copies of a line inside the batch collapse to the earliest one;
2. lines already taken by an earlier batch are dropped by an anti-join with
   the job's *ledger* (every line taken so far, one folder per batch). Only
   the ledger rows whose ``file_bucket`` (a hash of the file name) occurs in
   the batch are read, so a batch never rescans the whole history. Every
   ``MERGED`` ledger folders are merged into one, and every ``MERGED`` of those
   again, so a batch opens few folders however many came before it;
3. the job's outputs for the batch are written to ``.../batch_id=<n>``
   folders. A batch that is replayed after a failure excludes its own earlier
   ledger entries and overwrites its own folders, so restarts neither lose
   nor repeat a line.

Running state (counts, the current top list, the catalogue) is kept as one
folder per batch, built from the previous batch's folder plus the batch's new
lines, so each batch's work grows with the batch and the state, not with the
full history of deliveries. The stream's offsets and commits live in the
checkpoint location.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmetrics.functions.columns import genre_lookup, utc_day
from reelmetrics.operators.ranking import top_k, top_k_per_group
from reelmetrics.operators.stats import mean
from reelmetrics.plans.inputs import explode_genres, film_catalog, rating_rows
from reelmetrics.schemas import DELIVERED_LINES, FILMS
from reelmetrics.session import checkpoint_dir
from reelmetrics.sources import deliveries

FILE_BUCKETS = 256
MERGED = 16
BatchHandler = Callable[[DataFrame, int], None]


# ---------------------------------------------------------------------------
# Folder helpers (any Hadoop-compatible file system).


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _complete(spark: SparkSession, folder: str) -> bool:
    fs, done = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(done)


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a completed (``_SUCCESS``) folder under ``root``."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All committed batch folders under ``root`` (optionally only ids below ``before``)."""
    ids = [i for i in committed_batches(spark, root) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(root, i) for i in ids])


def latest_state(spark: SparkSession, root: str, schema, before: int) -> DataFrame | None:
    """The newest committed state folder with a batch id below ``before``; usually that of the batch just before."""
    if _complete(spark, batch_path(root, before - 1)):
        return spark.read.schema(schema).parquet(batch_path(root, before - 1))
    ids = [i for i in committed_batches(spark, root) if i < before]
    if not ids:
        return None
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))


def _write(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


# The state before the first batch is kept like that of a batch.
BEFORE_FIRST = -1


def _start_state(df: DataFrame, root: str) -> None:
    """Write the state before the first batch, unless there is a state already."""
    if not committed_batches(df.sparkSession, root):
        _write(df, root, BEFORE_FIRST)


def _claim(spark: SparkSession, root: str) -> None:
    """Tie a folder to the first stream that writes there, and refuse any other.

    A stream keeps its id in its checkpoint. One with a new checkpoint counts
    its batches from 0 again and would replace those in the folder.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if stream is None:
        return
    path = f"{root}/stream"
    fs, done = _fs(spark, f"{path}/_SUCCESS")
    if not fs.exists(done):
        spark.createDataFrame([(stream,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    elif spark.read.text(path).first()[0] != stream:
        raise ValueError(f"{root} belongs to a stream with another checkpoint; continue that one, or use a new folder")


# ---------------------------------------------------------------------------
# The ledger of delivered lines.


def file_bucket(col: str = "file_name"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(FILE_BUCKETS)).cast("int")


LEDGER_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp, file_bucket int"


def _ledger_folder(spark: SparkSession, root: str, first: int, size: int) -> list[str]:
    """The folder with the lines of ``size`` batches from ``first`` on, merged now if it is not there; none if they have no folder."""
    folder = batch_path(root, first) if size == 1 else f"{root}/merged/batches={size}/first={first}"
    if _complete(spark, folder):
        return [folder]
    part = size // MERGED
    parts = [path for n in range(MERGED) for path in _ledger_folder(spark, root, first + n * part, part)] if part else []
    if not parts:
        return []
    lines = spark.read.schema(LEDGER_SCHEMA).parquet(*parts)
    lines.sortWithinPartitions("file_bucket", "file_name", "line_no").write.mode("overwrite").parquet(folder)
    return [folder]


def ledger_folders(spark: SparkSession, root: str, before: int) -> list[str]:
    """Folders that together hold the lines of all batches below ``before``: less than ``MERGED`` of each size.

    Batches below the current one are final, so their merged folders are too. The merged
    batches' own folders stay, but are not read any more.
    """
    folders, end, size = [], before, 1
    while end > 0:
        while end % (size * MERGED):
            end -= size
            folders += _ledger_folder(spark, root, end, size)
        size *= MERGED
    return folders


def new_lines(batch: DataFrame, batch_id: int, ledger_root: str) -> DataFrame:
    """The batch's delivered lines not taken by any earlier batch, each once, earliest copy.

    The result is written to the ledger as this batch's folder and returned
    read back from it, so every later step of the batch sees exactly what the
    ledger holds.
    """
    spark = batch.sparkSession
    _claim(spark, ledger_root)
    lines = deliveries.earliest_copies(batch).withColumn("file_bucket", file_bucket())
    buckets = [r.file_bucket for r in lines.select("file_bucket").distinct().collect()]
    fresh = lines
    if folders := ledger_folders(spark, ledger_root, batch_id):
        earlier = spark.read.schema(LEDGER_SCHEMA).parquet(*folders).where(F.col("file_bucket").isin(buckets))
        fresh = lines.join(earlier.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    # Sorting by bucket clusters each file's lines, so later lookups skip row groups.
    _write(fresh.sortWithinPartitions("file_bucket", "file_name", "line_no"), ledger_root, batch_id)
    return spark.read.schema(LEDGER_SCHEMA).parquet(batch_path(ledger_root, batch_id))


def line_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered-line files under ``source_dir`` as a stream, oldest file first."""
    reader = spark.readStream.schema(DELIVERED_LINES).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_stream(stream: DataFrame, handler: BatchHandler, checkpoint_location: str,
               available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` on every micro-batch; with ``available_now`` process what is there and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------
# Jobs. Each ``*_handler`` builds the foreachBatch function for an output folder.


RATINGS_SINK_SCHEMA = ("file_name string, line_no bigint, user_id bigint, item_id bigint, rating int, "
                       "ts bigint, received_at timestamp")
REJECTS_SCHEMA = "file_name string, line_no bigint, line string, reason string, received_at timestamp"


def rating_ingest_handler(out_dir: str) -> BatchHandler:
    """Validate new rating lines; append typed ratings and quarantine rejected lines."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, f"{out}/ledger")
        classified = deliveries.classify_rating_lines(fresh).persist()
        try:
            _write(classified.where(F.col("reason").isNull()).select(
                "file_name", "line_no", "user_id", "item_id", "rating", "ts", "received_at"),
                f"{out}/ratings", batch_id)
            _write(classified.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", "line", "reason", "received_at"), f"{out}/rejects", batch_id)
        finally:
            classified.unpersist()

    return handle


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/ratings", RATINGS_SINK_SCHEMA)


DAILY_SCHEMA = "item_id bigint, day date, rating_count bigint, rating_sum bigint"


def daily_counts_handler(out_dir: str) -> BatchHandler:
    """Per-batch partial counts of new valid ratings per (film, UTC day of the rating)."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, f"{out}/ledger")
        parsed = deliveries.classify_rating_lines(fresh).where(F.col("reason").isNull())
        partial = (parsed.groupBy("item_id", utc_day(F.col("ts")).alias("day"))
                   .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").cast("long").alias("rating_sum")))
        _write(partial, f"{out}/daily_partials", batch_id)

    return handle


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current running counts: the partial counts of all committed batches added up."""
    partials = read_batches(spark, f"{out_dir.rstrip('/')}/daily_partials", DAILY_SCHEMA)
    return (partials.groupBy("item_id", "day")
            .agg(F.sum("rating_count").cast("long").alias("rating_count"),
                 F.sum("rating_sum").cast("long").alias("rating_sum")))


STATS_SCHEMA = "item_id bigint, rating_sum bigint, rating_count bigint"
TOP_SCHEMA = "rank int, item_id bigint, title string, avg_rating double"


def _start_item_stats(out: str, ratings: DataFrame) -> None:
    """Begin the per-film totals with those of the ratings table."""
    _start_state(rating_rows(ratings).groupBy("item_id")
                 .agg(F.sum("rating").cast("long").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")),
                 f"{out}/item_stats")


def _item_stats_step(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Add the batch's new valid lines to the per-film totals; return the new totals."""
    spark = batch.sparkSession
    stats_root = f"{out}/item_stats"
    previous = latest_state(spark, stats_root, STATS_SCHEMA, batch_id)
    fresh = new_lines(batch, batch_id, f"{out}/ledger")
    parsed = deliveries.classify_rating_lines(fresh).where(F.col("reason").isNull())
    added = parsed.select("item_id", F.col("rating").cast("long").alias("rating_sum"),
                          F.lit(1).cast("long").alias("rating_count"))
    current = (previous.unionByName(added).groupBy("item_id")
               .agg(F.sum("rating_sum").cast("long").alias("rating_sum"),
                    F.sum("rating_count").cast("long").alias("rating_count")))
    _write(current, stats_root, batch_id)
    return spark.read.schema(STATS_SCHEMA).parquet(batch_path(stats_root, batch_id))


def item_stats_handler(out_dir: str, ratings: DataFrame) -> BatchHandler:
    """Keep per-film rating totals current: the ratings table plus every new valid line."""
    out = out_dir.rstrip("/")
    _start_item_stats(out, ratings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _item_stats_step(batch, batch_id, out)

    return handle


def current_item_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest per-film totals with their mean."""
    state = latest_state(spark, f"{out_dir.rstrip('/')}/item_stats", STATS_SCHEMA, before=2 ** 62)
    if state is None:
        state = spark.createDataFrame([], STATS_SCHEMA)
    return state.withColumn("avg_rating", mean(F.col("rating_sum"), F.col("rating_count")))


def apply_delivery_to_item_stats(spark: SparkSession, out_dir: str, ratings: DataFrame,
                                 delivered_lines: DataFrame) -> DataFrame:
    """Merge one delivery (raw delivered lines) into the per-film totals kept under ``out_dir``.

    Lines already merged by an earlier call are skipped through the ledger, so
    applying the same delivery twice changes nothing. Returns the new totals.
    """
    out = out_dir.rstrip("/")
    _start_item_stats(out, ratings)
    _item_stats_step(delivered_lines, committed_batches(spark, f"{out}/item_stats")[-1] + 1, out)
    return current_item_stats(spark, out)


def top_films_handler(out_dir: str, ratings: DataFrame, films: DataFrame, k: int = 10) -> BatchHandler:
    """Keep per-film totals current and publish the k best-rated films after every batch.

    The totals start from the ratings table (written once as the state before
    the first batch) and each batch adds its new valid lines.
    """
    out = out_dir.rstrip("/")
    titles = film_catalog(films).select("item_id", "title")

    def best(stats: DataFrame) -> DataFrame:
        rated = (stats.withColumn("avg_rating", mean(F.col("rating_sum"), F.col("rating_count")))
                 .join(titles, "item_id"))
        first = top_k(rated, [F.desc("avg_rating"), F.asc("title"), F.asc("item_id")], k)
        return first.select("rank", "item_id", "title", "avg_rating")

    _start_item_stats(out, ratings)
    _start_state(best(current_item_stats(ratings.sparkSession, out).drop("avg_rating")), f"{out}/top_films")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write(best(_item_stats_step(batch, batch_id, out)), f"{out}/top_films", batch_id)

    return handle


def published_top_films(spark: SparkSession, out_dir: str) -> DataFrame:
    """The list published by the newest committed batch."""
    root = f"{out_dir.rstrip('/')}/top_films"
    state = latest_state(spark, root, TOP_SCHEMA, before=2 ** 62)
    return state if state is not None else spark.createDataFrame([], TOP_SCHEMA)


LAST_SCHEMA = ("user_id bigint, ts bigint, item_id bigint, genre_id int, genre string, "
               "file_name string, line_no bigint")


def last_genres_handler(out_dir: str, films: DataFrame, genres: DataFrame, k: int = 3) -> BatchHandler:
    """Keep each rater's k newest (rating, genre) entries across batches.

    The state holds at most k entries per rater; a batch merges its new
    entries with the state and keeps the k first under the same total order,
    which gives exactly the k first over everything seen.
    """
    out = out_dir.rstrip("/")
    catalog = film_catalog(films, genres).select("item_id", "genre_entries")
    order = [F.desc("ts"), F.asc("item_id"), F.asc("genre_id"), F.asc("file_name"), F.asc("line_no")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state_root = f"{out}/state"
        previous = latest_state(spark, state_root, LAST_SCHEMA, batch_id)
        fresh = new_lines(batch, batch_id, f"{out}/ledger")
        parsed = deliveries.classify_rating_lines(fresh).where(F.col("reason").isNull())
        entries = explode_genres(parsed.select("user_id", "ts", "item_id", "file_name", "line_no")
                                 .join(catalog, "item_id")).select(*LAST_SCHEMA_COLUMNS)
        merged = entries if previous is None else previous.unionByName(entries)
        kept = top_k_per_group(merged, ["user_id"], order, k).select(*LAST_SCHEMA_COLUMNS)
        _write(kept, state_root, batch_id)

    return handle


LAST_SCHEMA_COLUMNS = ["user_id", "ts", "item_id", "genre_id", "genre", "file_name", "line_no"]


def current_last_genres(spark: SparkSession, out_dir: str, k: int = 3) -> DataFrame:
    state = latest_state(spark, f"{out_dir.rstrip('/')}/state", LAST_SCHEMA, before=2 ** 62)
    if state is None:
        state = spark.createDataFrame([], LAST_SCHEMA)
    order = [F.desc("ts"), F.asc("item_id"), F.asc("genre_id"), F.asc("file_name"), F.asc("line_no")]
    return top_k_per_group(state, ["user_id"], order, k).select("user_id", "rank", "genre", "item_id", "ts")


CATALOG_SCHEMA = ("item_id bigint, title string, release_date string, video_release_date string, url string, "
                  "flags array<string>, received_at timestamp, file_name string, line_no bigint")
FILM_REJECTS_SCHEMA = REJECTS_SCHEMA


def film_upserts_handler(out_dir: str, films: DataFrame, genres: DataFrame) -> BatchHandler:
    """Merge each batch's valid catalogue lines into the catalogue; quarantine the rest.

    Every catalogue row remembers the delivery that set it (arrival time,
    file, line); a delivered line replaces the row only if it is later in
    that order, so an old file delivered again cannot undo a newer one.
    """
    out = out_dir.rstrip("/")
    lookup = genre_lookup(genres)
    stamp = ["received_at", "file_name", "line_no"]
    _start_state(films.select(*FILMS.fieldNames()).distinct()
                 .withColumn("received_at", F.lit(None).cast("timestamp"))
                 .withColumn("file_name", F.lit(None).cast("string"))
                 .withColumn("line_no", F.lit(None).cast("long")), f"{out}/catalog")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state_root = f"{out}/catalog"
        previous = latest_state(spark, state_root, CATALOG_SCHEMA, batch_id)
        fresh = new_lines(batch, batch_id, f"{out}/ledger")
        classified = deliveries.classify_film_lines(fresh, lookup).persist()
        try:
            _write(classified.where(F.col("reason").isNotNull())
                   .select("file_name", "line_no", "line", "reason", "received_at"), f"{out}/rejects", batch_id)
            delivered = classified.where(F.col("reason").isNull()).select(*previous.columns)
            # Null stamps (rows from the base catalogue) sort below every delivery.
            best = F.max(F.struct(*[F.col(c) for c in stamp], *[F.col(c) for c in FILMS.fieldNames()[1:]]))
            merged = (previous.unionByName(delivered).groupBy("item_id").agg(best.alias("_b"))
                      .select("item_id", *[F.col(f"_b.{c}").alias(c) for c in FILMS.fieldNames()[1:] + stamp]))
            _write(merged.select(*previous.columns), state_root, batch_id)
        finally:
            classified.unpersist()

    return handle


def current_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    state = latest_state(spark, f"{out_dir.rstrip('/')}/catalog", CATALOG_SCHEMA, before=2 ** 62)
    if state is None:
        state = spark.createDataFrame([], CATALOG_SCHEMA)
    return state.select(*FILMS.fieldNames())


# ---------------------------------------------------------------------------
# Whole runs over a data folder: stream the delivered lines, then read the result.


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"


def _process(spark: SparkSession, data_dir: str, table: str, handler: BatchHandler, run_dir: str,
             max_files_per_trigger: int | None = None) -> None:
    # A table is either one Parquet file in the data folder or a folder of part files.
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        stream = line_stream(spark, path, None, max_files_per_trigger)
    else:
        stream = line_stream(spark, data_dir, f"{table}.parquet", max_files_per_trigger)
    query = run_stream(stream, handler, f"{run_dir}/checkpoint")
    query.awaitTermination()


def run_rating_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every rating-line file under ``source_dir`` into ``out_dir`` and return the typed ratings."""
    stream = line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    run_stream(stream, rating_ingest_handler(out_dir), f"{out_dir.rstrip('/')}/checkpoint").awaitTermination()
    return ingested_ratings(spark, out_dir)


def streaming_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "rating-ingest")
    _process(spark, data_dir, "rating_lines", rating_ingest_handler(run), run)
    return ingested_ratings(spark, run)


def streaming_daily_film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "daily-film-counts")
    _process(spark, data_dir, "rating_lines", daily_counts_handler(run), run)
    return daily_counts(spark, run)


def streaming_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "top-films")
    ratings = spark.read.parquet(f"{data_dir.rstrip('/')}/ratings.parquet")
    films = spark.read.parquet(f"{data_dir.rstrip('/')}/films.parquet")
    _process(spark, data_dir, "rating_lines", top_films_handler(run, ratings, films), run)
    return published_top_films(spark, run)


def streaming_last_genres_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "last-genres")
    films = spark.read.parquet(f"{data_dir.rstrip('/')}/films.parquet")
    genres = spark.read.parquet(f"{data_dir.rstrip('/')}/genres.parquet")
    _process(spark, data_dir, "rating_lines", last_genres_handler(run, films, genres), run)
    return current_last_genres(spark, run)


def streaming_film_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "film-upserts")
    films = spark.read.parquet(f"{data_dir.rstrip('/')}/films.parquet")
    genres = spark.read.parquet(f"{data_dir.rstrip('/')}/genres.parquet")
    _process(spark, data_dir, "film_lines", film_upserts_handler(run, films, genres), run)
    return current_catalog(spark, run)
