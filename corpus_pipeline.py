"""From raw documents to training shards: quality, near duplicates, benchmark leaks, source mixture, shards.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before it kept, and the folder of the other tables; ``run`` writes what each returns as
Parquet below the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.contamination import find_items
from reelmetrics.llm.mixing import mix, mixed_documents, source_sizes, weighted_targets
from reelmetrics.llm.quality import quality_scores
from reelmetrics.llm.sharding import kd_shards
from reelmetrics.llm.similar import similar_documents
from reelmetrics.llm.storage import kept

SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rejected = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("not keep").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    copies = similar_documents(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    leaks = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document once, and half as many words again from sources weighed 3, 1, 2 in turn, none more than twice.

    A document used twice is on two rows.
    """
    sizes = source_sizes(docs)
    words = [size for _, size in sizes]
    more = weighted_targets(words, [(3, 1, 2)[i % 3] for i in range(len(words))], 0.5 * sum(words), 1)
    return mixed_documents(mix(docs, sizes, [a + b for a, b in zip(words, more, strict=True)]))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's shard and slot; shards hold nearly equal bytes. Repeated rows have slots of their own."""
    rows = kept(docs.select(F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("document"))
                .withColumn("row", F.monotonically_increasing_id()))
    slots = kd_shards(rows.select(F.col("row").alias("doc_id"), "document.text", "document.lang", "document.source"), shards=SHARDS)
    return rows.join(slots.select(F.col("doc_id").alias("row"), "shard", "slot"), "row").select("document.*", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("source mixture", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir))
    return docs
