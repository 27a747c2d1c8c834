"""Test that LSH finds nearly all pairs that brute force finds, with no false positives."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from citygauge.llm import embedding_dedup
from citygauge.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    normalize_rows,
)
from citygauge.llm.embedding_dedup import near_duplicates
from tests.llm.corpus import create_df, find_connected_components
from tests.plans import get_plan_nodes

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def run(spark, rows, schema=SCHEMA, **options):
    result = near_duplicates(create_df(spark, rows, schema), **options).collect()
    assert len(result) == len({row.id for row in result})
    return {vec_id: (n_links, component) for vec_id, n_links, component in result}


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_buckets_are_independent_of_batching():
    unit_vectors = np.vstack(
        [np.eye(64), normalize_rows(np.random.default_rng(10).normal(size=(40, 64)))]
    )
    hasher = CrossPolytopeHash(
        width=64, hashes_per_table=2, n_tables=2, n_probes=8, seed=0
    )
    unbatched = np.concatenate(
        [hasher.buckets(vector[None]) for vector in unit_vectors]
    )
    np.testing.assert_array_equal(hasher.buckets(unit_vectors), unbatched)


@pytest.mark.usefixtures("as_if_skewed")
def test_float_vectors_are_shuffled_as_floats_and_compared_as_doubles(
    spark, stored_plans
):
    rng = np.random.default_rng(13)
    unit_vectors = normalize_rows(rng.normal(size=(100, 64)))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(unit_vectors[:1], 40, axis=0), 0.975
    )
    floats = np.vstack(
        [unit_vectors, make_vectors_at_cosine(rng, unit_vectors, 0.95), cluster]
    ).astype(np.float32)
    schema = "vec_id long, embedding array<float>"
    actual = run(spark, enumerate(floats.tolist()), schema, recall=1 - 1e-9)

    doubles = normalize_rows(floats.astype(np.float64))
    n_links = (doubles @ doubles.T >= 0.95).sum(axis=1) - 1
    assert [actual[vec_id][0] for vec_id in range(len(floats))] == n_links.tolist()
    plan_nodes = [node for plan in stored_plans for node in get_plan_nodes(plan)]
    shuffle_schemas = [
        node.schema().simpleString()
        for node in plan_nodes
        if node.nodeName() == "Exchange"
    ]
    assert any("array<float>" in columns for columns in shuffle_schemas)
    assert not any(
        "array<double>" in columns or "buckets" in columns
        for columns in shuffle_schemas
    )


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(11)
    unit_vectors = normalize_rows(rng.normal(size=(1000, 100)))
    neighbors = np.vstack(
        [
            make_vectors_at_cosine(rng, unit_vectors[:700], 0.9501),
            make_vectors_at_cosine(rng, unit_vectors[700:], 0.9499),
        ]
    )
    actual = run(spark, enumerate(np.vstack([unit_vectors, neighbors]).tolist()))
    assert (
        sum(actual[1000 + vec_id] == (1, vec_id) for vec_id in range(700)) >= 0.97 * 700
    )
    assert all(actual[vec_id] == (0, vec_id) for vec_id in range(1700, 2000))
    assert max(n_links for n_links, _ in actual.values()) == 1


@pytest.mark.usefixtures("small_tiles")
def test_clusters_chains_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(12)
    centres = normalize_rows(rng.normal(size=(60, 24)))
    chain = [centres[:1]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    clusters = [
        make_vectors_at_cosine(rng, np.repeat(centres[[centre]], size, axis=0), cosine)
        for centre, size, cosine in [
            (1, 90, 0.998),
            (1, 20, 0.96),
            (2, 60, 0.975),
            (3, 30, 0.999),
        ]
    ]
    unit_vectors = np.vstack(
        [centres, *chain, *clusters, np.repeat(centres[[2]], 40, axis=0)]
    )
    scales = rng.choice([1.0, 1.0, 1e-200, 1e200], (len(unit_vectors), 1))
    rows = list(enumerate((unit_vectors * scales).tolist(), -50))
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [None] * 24,
        [math.nan] * 24,
        [math.inf, 1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 1000),
        (2000, [1.0]),
        (2001, [2.0, 0.0]),
        (None, rows[0][1]),
        rows[1],
    ]
    actual = run(spark, rows + edge_case_rows, recall=1 - 1e-9, max_cliques=1)

    is_linked = unit_vectors @ unit_vectors.T >= 0.95
    labels = find_connected_components(
        range(len(unit_vectors)), np.argwhere(is_linked).tolist()
    )
    expected = {
        row - 50: (is_linked[row].sum() - 1, labels[row] - 50) for row in labels
    }
    expected |= {vec_id: (0, vec_id) for vec_id, _ in enumerate(invalid_vectors, 1000)}
    assert actual == expected | {2000: (1, 2000), 2001: (1, 2000)}


def test_high_dimensional_outliers_match_without_increasing_hash_dimension(
    spark, monkeypatch
):
    rng = np.random.default_rng(14)
    dimensions = []
    original_tuned = CrossPolytopeHash.tuned
    low_dim = normalize_rows(rng.normal(size=(500, 64)))
    high_dim = normalize_rows(rng.normal(size=(1, 10_000)))
    extended = [
        np.append(low_dim[row], scale * high_dim) for row, scale in ((0, 0.1), (1, 0.4))
    ]
    vectors = [
        *low_dim,
        high_dim[0],
        make_vectors_at_cosine(rng, high_dim, 0.99)[0],
        *extended,
    ]

    def spy_tuned(n_vectors, dimension, *args):
        dimensions.append(dimension)
        return original_tuned(n_vectors, dimension, *args)

    monkeypatch.setattr(
        embedding_dedup, "CrossPolytopeHash", SimpleNamespace(tuned=spy_tuned)
    )
    actual = run(spark, enumerate(vector.tolist() for vector in vectors))
    linked = {
        vec_id: component for vec_id, (n_links, component) in actual.items() if n_links
    }
    assert (dimensions, linked) == ([64], {0: 0, 502: 0, 500: 500, 501: 500})


def test_empty_table(spark):
    assert run(spark, []) == {}
