"""Jobs that run the corpus operators with preset parameters on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
)

from pitchwork.llm.credentials import CREDENTIAL_RULES, scan_credentials
from pitchwork.llm.decontamination import flag_contaminated
from pitchwork.llm.embedding_dedup import embedding_classes
from pitchwork.llm.jaccard_join import Similarity, jaccard_classes
from pitchwork.llm.language_id import identify_language, learn_profiles
from pitchwork.llm.mixing import Corpus
from pitchwork.llm.quality import ByteNetwork, score_quality, train_quality_model
from pitchwork.llm.steps import join_results
from pitchwork.llm.toxicity import score_toxicity, train_toxicity_model
from pitchwork.llm.training import sample_examples

# Default data mix: weights assigned round-robin to the sorted sources, the budget as a multiple of
# the total word count, and the maximum number of times a document can be sampled.
WEIGHT_CYCLE = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

# Held-out fold for each model, as (number of folds, fold index).
QUALITY_FOLD = (4, 2)
LANGUAGE_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold_index`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold_index


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `size`, its source's size and `target`, and words sampled (`taken`)."""
    corpus = Corpus(read_table(spark, data_dir, "documents"))
    mix_args = (
        corpus.weights_in_turn(WEIGHT_CYCLE),
        BUDGET_SHARE * corpus.total_size,
        MAX_EPOCHS,
    )
    join_keys = {name: col(name) for name in ("id", "version")}
    sampled_sizes_df = (
        corpus.schedule(*mix_args).groupBy(*join_keys).agg(F.sum("size").alias("taken"))
    )
    return join_results(corpus.targets(*mix_args), sampled_sizes_df, join_keys).select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `kind:start:end` spans, plus counts and a digest of `certain` ones."""

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(certain_matches, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    certain_matches = F.filter("credentials", lambda span: span.certain)
    return scan_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_matches(rule.name).alias(f"n_{rule.name}")
            for rule in CREDENTIAL_RULES
            if rule.certain is not None
        ),
        sha2(format_spans(certain_matches), 256).alias("base_sha256"),
        format_spans(col("credentials")).alias("spans"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    components_df = jaccard_classes(
        documents, Similarity(shingle_words=4, threshold=0.85)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*TOXICITY_FOLD)
    labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = train_toxicity_model(sample_examples(documents, labels, "toxic"))
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with profiles trained without the `held_out` documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_FOLD)
    return identify_language(
        documents, learn_profiles(documents.where(~is_held_out))
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count and highest-containment item."""
    documents = read_table(spark, data_dir, "documents")
    scores = col("leaks.containment")
    top_item_id = get(
        "leaks.item_id", array_position(scores, array_max(scores)).cast("int") - 1
    )
    return flag_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        coalesce(array_max(scores), lit(0.0)).alias("containment"),
        top_item_id.alias("item_id"),
    )


def quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ByteNetwork:
    """Train a quality model on `documents` and the `data_dir` labels, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*QUALITY_FOLD))
    return train_quality_model(sample_examples(documents, labels, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the `held_out` labels."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, quality_model(spark, documents, data_dir)).select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )
