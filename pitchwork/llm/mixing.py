"""Mix sources to target weights with weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count divided by the source's weight. Sorting by finish time keeps the
sources in proportion throughout the mix, which is then truncated at the budget. When a source is
exhausted, its share is redistributed to the others by weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from pitchwork.llm.steps import (
    join_results,
    unique_column_name,
    deduplicate_by_key,
    running_totals,
    staging,
)
from pitchwork.operators.joins import content_hash, salted_lookup
from pitchwork.operators.numbering import number_rows
from pitchwork.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"


class Corpus:
    """Documents and their word counts, computed once and reused across mixes.

    Rows with the same id, source and text count as one document. A null id or source is treated as
    a regular value, and a null text has size 0. Documents of size 0 are never sampled.

    Attributes:
        sizes: (id, version, source, size) for every document.
        sources: (source, source_size, count) for every source.
        total_size: The total word count of all documents.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        source_column: str = "source",
        text_column: str = "text",
    ):
        self._documents = documents
        self._key = {
            "id": col(id_column),
            "version": content_hash(source_column, text_column),
        }
        word_count = coalesce(regexp_count(text_column, lit(WORD)), lit(0))
        self.sizes = materialize(
            documents.select(
                *(column.alias(name) for name, column in self._key.items()),
                col(source_column).alias("source"),
                word_count.cast("bigint").alias("size"),
            ).distinct()
        )
        totals = F.sum("size").alias("source_size"), count("*").alias("count")
        self.sources = materialize(self.sizes.groupBy("source").agg(*totals))
        self.total_size: int = self.sources.select(F.sum("source_size")).first()[0] or 0

    def weights_in_turn(self, weight_cycle: Sequence[float]) -> DataFrame:
        """Return (source, weight), assigning weights round-robin to sorted sources, nulls last."""
        numbered = number_rows(self.sources, [asc_nulls_last("source")], "number")
        cycle_index = ((col("number") - 1) % len(weight_cycle)).cast("int")
        weight = get(lit([float(weight) for weight in weight_cycle]), cycle_index)
        return numbered.select("source", weight.alias("weight"))

    def targets(self, weights: DataFrame, budget: float, max_epochs: int) -> DataFrame:
        """Return `sizes` with `source_size` and `target`, the source's target word count in a mix.

        The budget is allocated by weight. Each target is capped at `max_epochs` times the source's
        size, and the excess is redistributed until no target exceeds its cap.
        """
        weight = col("weight")
        capacity = col("source_size") * max_epochs
        sources = materialize(self._weighted(weights))
        words_per_weight = 0.0
        while True:
            is_capped = (weight > 0) & (capacity <= weight * words_per_weight)
            capped_words, uncapped_weight = sources.select(
                F.sum(when(is_capped, capacity).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if (
                not uncapped_weight
                or (budget - capped_words) / uncapped_weight <= words_per_weight
            ):
                break
            words_per_weight = (budget - capped_words) / uncapped_weight
        target = least(capacity.cast("double"), weight * words_per_weight).alias(
            "target"
        )
        return self._by_source(
            self.sizes, sources.select("source", "source_size", target)
        )

    def schedule(
        self, weights: DataFrame, budget: float, max_epochs: int = 1, seed: int = 0
    ) -> DataFrame:
        """Return `sizes` with `epoch`, `finish_time` and `position`, one row per entry in the mix.

        `weights` has `source` and `weight`. If a source has several weights, the largest is used;
        sources without a positive weight are excluded. Whole documents are sampled, each at most
        `max_epochs` times, while the mix stays within `budget` words. Finish time ties are broken
        by source. The result depends on `seed` and the documents, not on their partitioning.
        """
        active_sources = (
            self._weighted(weights).where(col("weight") > 0).select("source", "weight")
        )
        queued = (
            self._by_source(self.sizes.where(col("size") > 0), active_sources)
            .withColumn(
                "epoch", explode(lit(list(range(max_epochs))).cast("array<int>"))
            )
            .withColumn("ticket", xxhash64(lit(seed), "epoch", "id", "version"))
        )
        with staging() as stage:
            queue_order = ["epoch", "ticket", "id", "version"]
            cumulative = running_totals(
                queued, queue_order, {"given": col("size")}, ["source"], stage
            )
            finish_time = (col("given") / col("weight")).alias("finish_time")
            with_finish_time = stage(
                cumulative.select(*self.sizes.columns, "epoch", finish_time)
            )
            totals = {"mixed": col("size"), "position": lit(1)}
            merged = running_totals(with_finish_time, ["finish_time", "source"], totals)
        return merged.where(col("mixed") <= budget).drop("mixed")

    def mix(
        self, weights: DataFrame, budget: float, max_epochs: int = 1, seed: int = 0
    ) -> DataFrame:
        """Return the documents selected by `schedule` with all their columns, sorted by `position`.

        Adds `epoch` and `position`, overwriting any input columns with those names.
        """
        key_col = unique_column_name()
        schedule_col = unique_column_name()
        added_cols = ("epoch", "position")
        scheduled = self.schedule(weights, budget, max_epochs, seed)
        positions = scheduled.select(
            struct(*self._key).alias(key_col), struct(*added_cols).alias(schedule_col)
        )
        # A struct key is null-safe. Using the same type on both sides avoids a second shuffle.
        join_key = struct(*self._key.values()).cast(positions.schema[key_col].dataType)
        return (
            deduplicate_by_key(
                self._documents.withColumn(key_col, join_key),
                [col(key_col)],
                self._key["id"],
            )
            .join(positions, key_col)
            .withColumns({name: col(schedule_col)[name] for name in added_cols})
            .drop(key_col, schedule_col)
            .orderBy("position")
        )

    def _weighted(self, weights: DataFrame) -> DataFrame:
        """Return `sources` with a `weight` column, defaulting to 0 if missing or invalid."""
        weight = col("weight").cast("double")
        valid_weights = (
            weights.where((weight > 0) & (weight < float("inf")))
            .groupBy("source")
            .agg(F.max(weight).alias("weight"))
        )
        return join_results(
            self.sources, valid_weights, {"source": col("source")}
        ).fillna(0.0, "weight")

    def _by_source(self, df: DataFrame, sources: DataFrame) -> DataFrame:
        """Join on source, salting large sources. The struct key makes the join null-safe."""
        join_key = struct("source")
        return salted_lookup(
            df.withColumn("boxed", join_key),
            sources.withColumn("boxed", join_key).drop("source"),
            ["boxed"],
            "inner",
            sizes=self.sources.withColumn("boxed", join_key),
        ).drop("boxed")
