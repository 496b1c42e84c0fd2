"""Tests that source mixing schedules documents in weighted fair queuing order."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pitchwork.llm import jobs
from pitchwork.llm.mixing import Corpus
from tests.llm.support import documents, spaced_words
from tests.support import assert_same_rows, make_df, read_raw_rows, records

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def many_ranges(spark):
    """A session with AQE coalescing disabled, so small shuffles span multiple partitions as large ones would."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def allocate_budget(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (budget - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if uncapped[s] * budget_per_weight > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * budget_per_weight
                for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_schedule_follows_weighted_fair_queuing_up_to_budget(spark, many_ranges):
    rng = random.Random(3)
    weights = {"hot": 1.0, "small": 6.0, "mid": 2.0, None: 1.0}
    sources = rng.choices(list(weights), [12, 1, 4, 3], k=600)
    rows = [
        (n, "w " * rng.choice([1, 5, 5, 20]), source)
        for n, source in enumerate(sources)
    ]

    def collect_schedule(session, budget):
        corpus = Corpus(documents(session, rows, SCHEMA))
        schedule_df = corpus.schedule(
            make_df(session, WEIGHTS_SCHEMA, weights.items()), budget, max_epochs=2
        )
        return sorted(records(schedule_df), key=lambda row: row.position)

    full_schedule = collect_schedule(many_ranges, 10**9)
    cumulative_sizes = Counter()
    queues = defaultdict(list)
    for position, row in enumerate(full_schedule, 1):
        cumulative_sizes[row.source] += row.size
        queues[row.source].append(row.id)
        assert row.position == position
        assert row.finish_time == cumulative_sizes[row.source] / weights[row.source]
    assert full_schedule == sorted(
        full_schedule, key=lambda row: (row.finish_time, row.source or "")
    )
    for source, queue in queues.items():
        ids = [doc_id for doc_id, _, doc_source in rows if doc_source == source]
        first_epoch = queue[: len(ids)]
        second_epoch = queue[len(ids) :]
        assert (
            sorted(first_epoch) == sorted(second_epoch) == ids
            and ids != first_epoch != second_epoch
        )

    truncated = collect_schedule(spark, 3_000)
    assert truncated == full_schedule[: len(truncated)]
    assert (
        0
        <= 3_000 - sum(row.size for row in truncated)
        < full_schedule[len(truncated)].size
    )


def test_mix_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (None, "d", None),
        (2, long_text, None),
    ]
    excluded_rows = [
        (3, None, "x"),
        (4, " \n", "x"),
        (5, "e", "unweighted"),
        (6, "f", "broken"),
    ]
    weight_rows = [
        ("x", 1.0),
        ("x", 2.0),
        (None, 1.0),
        ("broken", float("nan")),
        ("absent", 9.0),
    ]
    docs_df = documents(spark, [*rows, *excluded_rows], SCHEMA).withColumnRenamed(
        "day", "position"
    )
    corpus = Corpus(docs_df)
    weights_df = make_df(spark, WEIGHTS_SCHEMA, weight_rows)
    mixed_df = corpus.mix(weights_df, 10**7, max_epochs=2)
    mixed_rows = records(mixed_df)
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert [row.position for row in mixed_rows] == list(range(1, 9))
    assert_same_rows(
        [(row.doc_id, row.text, row.source) for row in mixed_rows], rows[1:] * 2
    )
    assert_same_rows(
        corpus.targets(weights_df, 10**7, 2).select("source", "target").distinct(),
        [("x", 6.0), (None, 600_002.0), ("unweighted", 0.0), ("broken", 0.0)],
    )


def test_text_is_shuffled_once_for_join_and_once_for_sort(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    corpus = Corpus(documents(session, [(1, "a b", "x"), (2, "c", "y")], SCHEMA))
    corpus.mix(corpus.weights_in_turn([1]), 10).explain("formatted")
    plan = capsys.readouterr().out
    shuffles = re.findall(
        r"\) Exchange\nInput .*text#.*\nArguments: (hash|range)", plan
    )
    assert shuffles == ["hash", "range"]


def test_empty_table(spark):
    corpus = Corpus(documents(spark, [], SCHEMA))
    weights_df = corpus.weights_in_turn([1])
    assert corpus.total_size == corpus.mix(weights_df, 10).count() == 0
    assert corpus.targets(weights_df, 10, 1).count() == 0


def test_job_meets_source_targets_within_tolerance(many_ranges, corpus_dir):
    doc_sources = {}
    doc_sizes = {}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in read_raw_rows(corpus_dir, "documents"):
        doc_sources[row.doc_id], doc_sizes[row.doc_id] = row.source, len(
            spaced_words(row.text)
        )
        source_sizes[row.source] += doc_sizes[row.doc_id]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = allocate_budget(source_sizes, weights, 1.5 * source_sizes.total(), 2)

    result_rows = records(jobs.source_mix(many_ranges, corpus_dir))
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in result_rows],
        [
            (doc_id, doc_sizes[doc_id], source_sizes[source], targets[source])
            for doc_id, source in doc_sources.items()
        ],
    )
    for row in result_rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max(doc_sizes.values()) for s in targets
    )
