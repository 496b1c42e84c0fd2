"""Select conversations from reply trees using pointer-doubling self-joins.

After k joins, each message holds its ancestor 2^k replies up and the score totals in between, so
the number of joins is logarithmic in the tree depth. This scores every root-to-leaf path without
materializing it. The same ancestor tables are then used to expand the selected paths into
messages. These steps use only ids and scores; the texts are joined once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from pitchwork.llm.steps import Stage, running_totals, shuffles_freed, staging
from pitchwork.operators.joins import salted_lookup, without
from pitchwork.operators.numbering import number_rows
from pitchwork.operators.picking import last_per_key, top_per_key
from pitchwork.sources.scratch import materialize

_SUM_COLUMNS = ("depth", "score_sum", "scored")


def best_paths(messages: DataFrame, *, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top `branches` root-to-leaf paths, or all paths if None.

    `messages` has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns
    are ignored. The result has `tree_id`, `branch` (1-based rank), `path_score`, `turn` (starting
    from 1 at the root), `message_id`, `role` and `text`.

    A path's score is the mean of its finite scores, and paths with none rank last. Ties go to the
    longer path, then to the lower leaf id. A message with a null or missing parent is a root;
    messages in or below a cycle are excluded. A null tree or message id is treated as a regular
    value. Messages are deduplicated by id within each tree, keeping the highest score.
    """
    with staging() as stage:
        nodes = stage(_build_nodes(messages))
        levels = _ancestor_levels(nodes, stage)
        parents = nodes.select(col("up").alias("node"))
        leaves = without(_resolved_nodes(levels), parents, ["node"])
        paths = materialize(
            _expand_paths(stage(_rank_leaves(leaves, branches, stage)), levels)
        )
    texts = _build_nodes(messages, "role", "text")
    # Without a branch limit, the join is skewed: a root appears once for every leaf in its tree.
    if branches is None:
        path_messages = salted_lookup(paths, texts, ["node"], "inner")
    else:
        path_messages = paths.join(texts, "node")
    return path_messages.select(
        col("node.tree").alias("tree_id"),
        "branch",
        "path_score",
        "turn",
        col("node.message").alias("message_id"),
        "role",
        "text",
    )


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to unscored messages, each replying to the previous.

    Every row becomes a message, including duplicates. Null turns sort last, ties are broken by
    role and then text, and a null role or text becomes an empty string.

    Messages are numbered globally across range partitions, so a long conversation spans many
    tasks. The parent of a conversation's first message is not in its tree.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    order = ["conv_id", asc_nulls_last("turn")]
    message_id = col("message_id")
    with shuffles_freed(turns.sparkSession):
        numbered = number_rows(normalized, order, "message_id", ties=["role", "text"])
    return numbered.select(
        col("conv_id").alias("tree_id"),
        message_id,
        when(message_id > 1, message_id - 1).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def _build_nodes(messages: DataFrame, *content_cols: str) -> DataFrame:
    """Return (node, up, score, *content_cols) per message; `node` and `up` are (tree, message)."""
    tree_type, id_type = (
        messages.schema[name].dataType for name in ("tree_id", "message_id")
    )
    node_type = StructType().add("tree", tree_type).add("message", id_type)
    score = col("score").cast("double")
    parent = col("parent_id").try_cast(id_type)
    nodes = messages.select(
        struct("tree_id", "message_id").cast(node_type).alias("node"),
        when(parent.isNotNull(), struct("tree_id", parent).cast(node_type)).alias("up"),
        when(F.abs(score) < float("inf"), score).alias("score"),
        *content_cols,
    )
    return last_per_key(nodes, ["node"], ["score", "up", *content_cols])


def _rank_leaves(leaves: DataFrame, branches: int | None, stage: Stage) -> DataFrame:
    """Return (node, branch, path_score, turn) for the leaves of each tree's top `branches` paths.

    A large tree's leaves never land in a single task: lower-ranked leaves are dropped before the
    shuffle or, when there is no limit, all leaves are ranked across range partitions.
    """
    score = col("path_score")
    sort_key = struct(score.isNull(), -score, -col("depth"), "node.message")
    scored = leaves.withColumn(
        "path_score", try_divide("score_sum", "scored")
    ).withColumns({"tree": col("node.tree"), "order": sort_key})
    if branches is None:
        ranked = running_totals(scored, ["order"], {"branch": lit(1)}, ["tree"], stage)
    else:
        ranked = top_per_key(scored, ["tree"], ["order"], branches, "branch")
    branch = col("branch").cast("bigint")
    return ranked.select("node", branch, "path_score", col("depth").alias("turn"))


def _ancestor_levels(nodes: DataFrame, stage: Stage) -> list[DataFrame]:
    """Build the ancestor tables by pointer doubling.

    Level k holds `up`, the ancestor 2^k steps above, and sums from `node` up to but excluding `up`.
    A node whose `up` is null has reached its root and is omitted from later levels.
    """
    level = nodes.select(
        "node",
        "up",
        lit(1).cast("bigint").alias("depth"),
        coalesce("score", lit(0.0)).alias("score_sum"),
        col("score").isNotNull().cast("bigint").alias("scored"),
    )
    levels, previous_count = [level], None
    # If a join resolves no nodes, all remaining nodes are in or below a cycle.
    while (
        unresolved_count := (unresolved := level.where(col("up").isNotNull())).count()
    ) not in (0, previous_count):
        key_counts = unresolved.groupBy("up").count()
        ancestor_keys = key_counts.select(col("up").alias("node"))
        ancestors = (
            _resolved_nodes(levels).union(unresolved).join(ancestor_keys, "node")
        )
        lookup = ancestors.select(
            col("node").alias("up"), struct("up", *_SUM_COLUMNS).alias("above")
        )
        sums = (col(name) + coalesce(f"above.{name}", lit(0)) for name in _SUM_COLUMNS)
        joined = salted_lookup(unresolved, lookup, ["up"], sizes=key_counts)
        level = stage(joined.select("node", "above.up", *sums).toDF(*level.columns))
        previous_count = unresolved_count
        levels.append(level)
    return levels


def _resolved_nodes(levels: list[DataFrame]) -> DataFrame:
    """Return the nodes that have reached their root, with the sums over their full path."""
    return reduce(DataFrame.union, levels).where(col("up").isNull())


def _expand_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the selected `leaves` and all their ancestors, each with its `turn`.

    For each jump size, largest first, every message found so far adds its ancestor at that
    distance. A path enters at the first jump that fits it, so one deep tree adds no work for the
    others.
    """
    turn, paths = col("turn"), leaves.limit(0)
    for level_index, level in reversed(list(enumerate(levels[:-1]))):
        jump = 2**level_index
        current = struct("node", "turn")
        ancestor = struct(col("up").alias("node"), (turn - jump).alias("turn"))
        expanded = when(turn > jump, array(current, ancestor)).otherwise(array(current))
        paths = (
            paths.unionByName(leaves.where(turn.between(jump + 1, 2 * jump)))
            .join(level, "node", "left")
            .select("branch", "path_score", inline(expanded))
        )
    return paths.unionByName(leaves.where(turn == 1))
