"""Five-stage sequential pipeline that builds a training data mix from raw documents.

Each stage takes the session, the documents and the directory containing the `labels` and
`benchmark` tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pitchwork.llm.credentials import REDACTED, redact_credentials
from pitchwork.llm.decontamination import drop_contaminated
from pitchwork.llm.jaccard_join import Similarity, drop_near_duplicates
from pitchwork.llm.jobs import (
    BUDGET_SHARE,
    MAX_EPOCHS,
    WEIGHT_CYCLE,
    quality_model,
    read_table,
)
from pitchwork.llm.mixing import Corpus
from pitchwork.llm.quality import drop_low_quality
from pitchwork.sources.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a model trained on quality labels. Null text is treated as empty."""
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for redacted documents. No rows are dropped."""
    n_chars = when(col("text").contains(REDACTED), length("text")).otherwise(
        col("n_chars")
    )
    return redact_credentials(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix in training order with `epoch` and `position`. Drops texts with no words."""
    corpus = Corpus(docs)
    weights = corpus.weights_in_turn(WEIGHT_CYCLE)
    return corpus.mix(weights, BUDGET_SHARE * corpus.total_size, MAX_EPOCHS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir` and return the training mix.

    Each stage's output is checkpointed as Parquet on shared storage, so losing an executor
    recomputes at most part of one stage. A checkpoint is deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    prev_checkpoint = None
    for name, stage in STAGES:
        checkpoint = create_scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(checkpoint.path)
        if prev_checkpoint:
            prev_checkpoint.discard()
        docs = spark.read.parquet(checkpoint.path)
        prev_checkpoint = checkpoint
    prev_checkpoint.discard_at_exit()
    return docs
