"""One ``(spark, data_dir)`` entry point for each job over a folder of text, page and vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import find_items
from .filter_audit import audit_text_filters
from .language import scored
from .lines import drop_shared_lines
from .mixing import mix, source_sizes, weighted_targets
from .neighbours import nearest
from .pages import main_text
from .quality import quality_scores
from .sharding import kd_shards
from .similar import similar_documents
from .substrings import drop_repeated_passages


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of similar documents."""
    return similar_documents(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words in passages that occur earlier, and the SHA-256 of the rest."""
    return drop_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes, with its slot there."""
    return kd_shards(table(spark, data_dir, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by a mixture that weighs the sources 3, 1, 2 in turn and holds 1.5 times all words.

    ``uses`` tells the shard and the place there of each use of the document.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sizes = source_sizes(documents)
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    words = [size for _, size in sizes]
    mixture = mix(documents, sizes, weighted_targets(words, weights, 1.5 * sum(words), 2))
    return mixture.select("doc_id", "size", "source_size", "target", F.aggregate(
        "uses", F.lit(0).cast("long"), lambda total, x: total + x["n_words"]).alias("taken"), "uses")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because many documents share them, and the SHA-256 of the rest."""
    return drop_shared_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, with its length."""
    return main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every text under a hidden Markov model that never saw a seventh of them."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return scored(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document as seen by its text and its metadata, and whether to keep it."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order in which they can run."""
    return audit_text_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
