r"""Apply a chat template to conversations to produce training texts with a loss mask.

Each turn is rendered as `<turn><role>user</role>text</turn>` followed by a newline. If a message
contains one of the four tags, with any number of backslashes after its `<`, one more backslash is
added: `</turn>` becomes `<\/turn>`. This escaping prevents turn injection, is reversible, and
leaves all other text unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from pitchwork.llm.reply_trees import best_paths

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"

# Conversations with more turns than this are split across multiple rows.
MAX_TURNS_PER_PART = 1024

_REST_OF_TAG = r"(?=\\*+/?(?:turn|role)>)"


def format_conversations(
    messages: DataFrame,
    *,
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Format each of the `best_paths` through `messages` as a conversation.

    Returns `tree_id`, `branch`, `part`, `path_score`, `formatted` and `loss_spans`. The spans are
    the (start, end) offsets in `formatted` of the escaped texts from `loss_roles`, in code points,
    zero-based and end-exclusive. A null role or text is treated as empty. See `best_paths` for how
    ties, duplicate ids and cycles are handled.

    Each row holds at most `part_turns` turns, so no task collects a path of unbounded length.
    Longer conversations are split across rows and can be rebuilt by concatenating them in `part`
    order, starting at 0. Turns are never truncated or dropped.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    role, text = (escape(coalesce(name, lit(""))) for name in ("role", "text"))
    part_key = ["tree_id", "branch", "part"]
    cumulative_window = (
        Window.partitionBy(*part_key)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct((col("end") - length("text")).alias("start"), "end")
    sorted_turns = sort_array(
        collect_list(struct("turn", concat("head", "text").alias("piece")))
    )
    return (
        best_paths(messages, branches=branches)
        .withColumn("part", floor((col("turn") - 1) / part_turns))
        .withColumns(
            {"head": concat(lit(TURN_START), role, lit(ROLE_END)), "text": text}
        )
        .withColumn("length", length("head") + length("text") + len(TURN_END))
        .withColumn("end", F.sum("length").over(cumulative_window) - len(TURN_END))
        .groupBy(*part_key, "path_score")
        .agg(
            concat(array_join(sorted_turns["piece"], TURN_END), lit(TURN_END)).alias(
                "formatted"
            ),
            sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
                "loss_spans"
            ),
        )
    )


def escape(text: Column) -> Column:
    """Escape any chat template tags in `text`."""
    return regexp_replace(text, f"<{_REST_OF_TAG}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return regexp_replace(text, rf"<\\{_REST_OF_TAG}", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped (role, text) structs."""

    def parse_turn(segment: Column) -> Column:
        body = substring_index(segment, TURN_END, 1)
        role, text = (
            unescape(substring_index(body, ROLE_END, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(split(formatted, TURN_START), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""

    # Use Python slicing because Spark's substring rescans the text from the start for every span.
    @arrow_udf("array<string>")
    def slice_batch(texts: pa.Array, masks: pa.Array) -> pa.Array:
        def slice_text(text: str, spans: list[dict[str, int]]) -> list[str]:
            return [text[span["start"] : span["end"]] for span in spans]

        rows = (
            slice_text(text.as_py(), mask.as_py())
            for text, mask in zip(texts, masks, strict=True)
        )
        return pa.array(rows, pa.list_(pa.string()), size=len(texts))

    return transform(slice_batch(formatted, loss_spans), unescape)
