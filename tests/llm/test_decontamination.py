"""Tests that MinHash search finds the same benchmark items as exact containment, at any document length."""

import random

import pytest

from pitchwork.llm import jobs, sql
from pitchwork.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_words,
    sentence,
    shingle_set,
)
from tests.support import assert_same_rows, records

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("block_bytes", [16 << 20, 12_000])
def test_leaks_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(2)
    items = [
        generate_words(f"item {n}", size)
        for n, size in enumerate([5, 6, 9, 14, 24, 70, 300] * 3)
    ]
    texts = []
    for i in range(300):
        item, split = rng.choice(items), rng.randrange(5, 60)
        injected_text = rng.choice(
            [
                replace_random_words(item, rng.randint(0, 3), rng),
                " ".join(item[: len(item) * 9 // 10]),
                " ".join(
                    [*item[split - 4 :], sentence(f"between {i}", 500), *item[:split]]
                ),
            ]
        )
        padding_length = 50_000 if i < 3 else rng.choice([0, 3, 200])
        texts.append(
            f"{sentence(i, padding_length)} {injected_text} {sentence(-i - 1, padding_length)}"
        )

    benchmark_shingles = [shingle_set(item, 5) for item in items]
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(
            shingle_set(text.split(), 5) for text in texts
        )
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    benchmark_df = documents(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    docs_df = documents(spark, list(enumerate(texts)))
    flagged_df = flag_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert 100 < len(expected) < 280 and 0.8 in [
        containment for *_, containment in expected
    ]
    assert_same_rows(flagged_df.selectExpr("doc_id", "inline(leaks)"), expected)


@pytest.mark.parametrize("block_bytes", [16 << 20, 1])
def test_handles_edge_case_rows(spark, block_bytes):
    item = "What is the capital of the moon?"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "Yes"),
    ]
    items.append((6, sentence("long", 200_000)))
    leaked_text = "Quiz: “WHAT is the\ncapital, of the Moon”. Yes."
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (None, "clean"),
        (2, None),
        (3, ""),
        (4, "yes!"),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)
    name_collision_df = docs_df.withColumnRenamed("size", "leaks")
    flagged_df = flag_contaminated(
        name_collision_df, benchmark_df, block_bytes=block_bytes
    )
    assert_same_rows(
        [
            (row.doc_id, row.contaminated, str([leak["item_id"] for leak in row.leaks]))
            for row in records(flagged_df)
        ],
        [
            *((doc_id, True, "[None, 1]") for doc_id in (1, 1, None)),
            *((doc_id, False, "[]") for doc_id in (None, 2, 3)),
            (4, True, "[5]"),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), rows[3:6])


def test_empty_tables(spark):
    rows = [(1, "one two three four five")]
    flagged_df = flag_contaminated(
        documents(spark, rows), documents(spark, [], BENCHMARK_SCHEMA)
    )
    assert_same_rows(flagged_df.select("doc_id", "contaminated"), [(1, False)])
    assert (
        flag_contaminated(
            documents(spark, []), documents(spark, rows, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )


def test_job_matches_reference_sql(spark, corpus_dir, corpus_duck):
    expected = corpus_duck.sql(sql.get_query("benchmark_leaks")).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_leaks(spark, corpus_dir), expected)
