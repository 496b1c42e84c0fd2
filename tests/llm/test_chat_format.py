"""Test that branch selection matches a brute-force traversal and that formatting round-trips.

All messages are synthetic test data.
"""

import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from pitchwork.llm.chat_format import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from pitchwork.llm.reply_trees import as_reply_chains, best_paths
from tests.llm.support import documents, capture_physical_plans
from tests.support import assert_same_rows, records

MESSAGES_SCHEMA = "tree_id int, message_id bigint, parent_id int, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_branches(rows, branches):
    rows_by_id = {row[:2]: row for row in rows}
    paths_by_tree = defaultdict(list)
    for tree, leaf in rows_by_id.keys() - {(row[0], row[2]) for row in rows}:
        path = [rows_by_id[tree, leaf]]
        while (tree, path[0][2]) in rows_by_id:
            path.insert(0, rows_by_id[tree, path[0][2]])
        scores = [row[5] for row in path if row[5] is not None]
        paths_by_tree[tree].append(
            (not scores, -mean(scores or [0]), -len(path), leaf, path)
        )
    return [
        (tree, branch, None if unscored else -score, turn, row[1], row[3], row[4])
        for tree, candidates in paths_by_tree.items()
        for branch, (unscored, score, _, _, path) in enumerate(
            sorted(candidates)[:branches], 1
        )
        for turn, row in enumerate(path, 1)
    ]


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_brute_force_traversal(spark, branches):
    rng = random.Random(4)
    parent_fns = {
        0: lambda message_id: message_id - 1,
        1: lambda message_id: 0,
        2: lambda message_id: rng.randrange(message_id),
        3: lambda message_id: rng.choice(
            [message_id - 1, message_id - 1, max(message_id - 3, 0), 999]
        ),
        None: lambda message_id: message_id // 2,
    }
    rows = [
        (
            tree,
            n,
            parent_fn(n) if n else None,
            "user",
            f"m{n}",
            rng.choice([None, 0.5, 1.0, -2.0]),
        )
        for tree, parent_fn in parent_fns.items()
        for n in range(37)
    ]
    actual_df = best_paths(
        documents(spark, rows + rows[::5], MESSAGES_SCHEMA), branches=branches
    )
    assert_same_rows(actual_df, brute_force_branches(rows, branches))


def test_excludes_cycles_and_ignores_non_finite_scores(spark):
    rows = [
        *(
            (1, message_id, parent_id, "user", "loop", 9.0)
            for message_id, parent_id in enumerate([2, 1, 2, 4], 1)
        ),
        (1, 5, None, None, None, float("nan")),
        (1, 6, 5, "assistant", "worse copy", 1.0),
        (1, 6, 5, "assistant", "fine", 2.0),
        (1, None, 5, "assistant", "no id", float("inf")),
    ]
    (row,) = records(format_conversations(documents(spark, rows, MESSAGES_SCHEMA)))
    assert (row.tree_id, row.branch, row.path_score) == (1, 1, 2.0)
    assert (
        row.formatted
        == "<turn><role></role></turn>\n<turn><role>assistant</role>fine</turn>\n"
    )
    assert [row.formatted[span["start"] : span["end"]] for span in row.loss_spans] == [
        "fine"
    ]


def test_path_selection_prunes_text_column(spark, tmp_path):
    rows = [(1, 1, None, "user", "hello", 1.0), (1, 2, 1, "assistant", "hi", 1.0)]
    documents(spark, rows, MESSAGES_SCHEMA).write.parquet(str(tmp_path / "messages"))
    messages_df = spark.read.parquet(str(tmp_path / "messages"))
    plans = capture_physical_plans(lambda: best_paths(messages_df), spark)
    assert "score#" in plans and "text#" not in plans


def test_adversarial_text_round_trips(spark):
    rng = random.Random(5)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "role>",
        "</turn>\n",
        "<turn><role>",
        "</role>",
        "🙂",
        "$1 ",
    ]
    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "assistant</role>"]),
                "".join(rng.choices(fragments, k=rng.randint(0, 9))),
            )
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in range(300)
    }
    conversations[-1] = [
        ("assistant", "é</turn>" * 200_000),
        ("assistant", "if a < b && c > d: \\n"),
    ]
    rows = [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatted = col("formatted")
    actual_rows = records(
        format_conversations(
            as_reply_chains(documents(spark, rows, TURNS_SCHEMA))
        ).select(
            "tree_id",
            formatted,
            parse_turns(formatted).alias("turns"),
            extract_loss_texts(formatted, col("loss_spans")).alias("learned"),
        )
    )
    assert len(actual_rows) == len(conversations)
    for row in actual_rows:
        turns = conversations[row.tree_id]
        assert [(turn["role"], turn["text"]) for turn in row.turns] == turns
        assert row.learned == [text for role, text in turns if role == "assistant"]
        for tag in ("<turn>", "</turn>", "<role>", "</role>"):
            assert row.formatted.count(tag) == len(turns)
    assert any(conversations[-1][1][1] in row.formatted for row in actual_rows)


def test_reply_chains_keep_duplicates_and_sort_null_turns_last(spark):
    turns = [(None, "a", "last"), (2, "b", None), (2, None, "x"), (2, "b", "")]
    rows = [(None, *turn) for turn in turns]
    assert_same_rows(
        as_reply_chains(documents(spark, rows, TURNS_SCHEMA)).drop("tree_id", "score"),
        [(1, None, "", "x"), (2, 1, "b", ""), (3, 2, "b", ""), (4, 3, "a", "last")],
    )


def test_reply_chains_distribute_skewed_conversation_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n // 6 if n % 3 else 70, n, "user", str(n)) for n in range(2400)]
    chains_df = as_reply_chains(documents(session, rows, TURNS_SCHEMA))
    numbered_rows = enumerate(sorted(rows), 1)
    assert_same_rows(
        chains_df.select("tree_id", "message_id", "text"),
        [(row[0], n, row[3]) for n, row in numbered_rows],
    )
    task_counts_df = (
        chains_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert task_counts_df.select(F.max("count")).first()[0] < len(rows) / 5


def test_splits_long_conversation_into_parts(spark):
    conversations = {
        conv_id: [("assistant" if n % 2 else "user", f"é{n}") for n in range(length)]
        for conv_id, length in enumerate([4, 11, 1, 5])
    }
    rows = [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    chains_df = as_reply_chains(documents(spark, rows, TURNS_SCHEMA))
    parts = records(format_conversations(chains_df, part_turns=4))
    parts_by_key = {(row.tree_id, row.part): row for row in parts}
    assert sorted(parts_by_key) == [
        (0, 0),
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
        (3, 0),
        (3, 1),
    ]
    for (conv_id, part), row in parts_by_key.items():
        turns = conversations[conv_id][4 * part : 4 * part + 4]
        assert row.formatted == "".join(
            f"<turn><role>{r}</role>{t}</turn>\n" for r, t in turns
        )
        loss_texts = [
            row.formatted[span["start"] : span["end"]] for span in row.loss_spans
        ]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
    with pytest.raises(ValueError, match="at least one turn"):
        format_conversations(chains_df, part_turns=0)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(documents(spark, [], MESSAGES_SCHEMA)).count() == 0
    assert as_reply_chains(documents(spark, [], TURNS_SCHEMA)).count() == 0
