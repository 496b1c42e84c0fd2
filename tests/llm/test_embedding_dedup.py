"""Tests that sign-hashing LSH links similar vectors with high recall and no false positives."""

import math

import numpy as np
import pytest

from pitchwork.llm import jobs, sql
from pitchwork.llm.embedding_dedup import SignHashing, embedding_classes
from tests.llm.support import find_connected_components, documents
from tests.support import assert_same_rows, records

SCHEMA = "vec_id bigint, embedding array<double>"


def close(one, other):
    return one @ other / math.sqrt((one @ one) * (other @ other)) >= 0.9


def rotate_vector(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to the unit-length `vector`."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(count, rng):
    vectors = rng.standard_normal((count, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(0)
    centres = random_unit_vectors(1_000, rng)
    neighbours = [
        rotate_vector(c, 0.9001 if n < 500 else 0.8999, rng)
        for n, c in enumerate(centres)
    ]
    rows = [
        (vec_id, vector.tolist())
        for vec_id, vector in enumerate([*centres, *neighbours])
    ]
    result_rows = records(embedding_classes(documents(spark, rows, SCHEMA)))
    linked_rows = [row for row in result_rows if row.n_links]
    assert len(result_rows) == 2_000 and len(linked_rows) >= 0.98 * 1_000
    assert all(
        (row.n_links, row.component_id) == (1, row.vec_id % 1_000)
        for row in linked_rows
    )
    assert all(row.component_id < 500 for row in linked_rows)


def test_skewed_buckets_are_tiled_without_missing_or_duplicate_links(spark):
    rng = np.random.default_rng(1)
    duplicate, cluster_centre, *chain = random_unit_vectors(3, rng)
    for _ in range(12):
        chain.append(rotate_vector(chain[-1], 0.97, rng))
    near_duplicates = [rotate_vector(cluster_centre, 0.99, rng) for _ in range(150)]
    vectors = [
        *[duplicate] * 100,
        *near_duplicates,
        *chain,
        *random_unit_vectors(50, rng),
    ]
    vectors_by_id = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows = [(key, vector.tolist()) for key, vector in vectors_by_id.items()]
    assert_same_rows(
        embedding_classes(documents(spark, rows, SCHEMA), miss_rate=1e-4, tile_rows=32),
        [
            (key, links, root, key == root)
            for key, (links, root) in find_connected_components(
                vectors_by_id, close
            ).items()
        ],
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 0.0],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        *enumerate(invalid_vectors, 10),
        (0, valid_vectors[0]),
        (None, valid_vectors[0]),
    ]
    singletons = [(key, 0, key, True) for key in (3, 4, *range(10, 22))]
    assert_same_rows(
        embedding_classes(documents(spark, rows, SCHEMA)),
        [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False), *singletons],
    )


def test_empty_table(spark):
    assert embedding_classes(documents(spark, [], SCHEMA)).count() == 0


@pytest.mark.parametrize("rows", [0, 10**4, 10**7, 10**11])
def test_plan_meets_target_miss_rate_across_row_counts(rows):
    plan = SignHashing.plan(rows, 512, threshold=0.9, miss_rate=0.005)
    collision_probability = (1 - math.acos(0.9) / math.pi) ** plan.bits
    assert (
        1 - collision_probability
    ) ** plan.tables <= 0.005 and rows / 2**plan.bits <= 512


def test_job_matches_reference_sql(spark, corpus_dir, corpus_duck):
    expected = corpus_duck.sql(sql.get_query("near_duplicate_vectors")).to_arrow_table()
    assert_same_rows(jobs.near_duplicate_vectors(spark, corpus_dir), expected)
