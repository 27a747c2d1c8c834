"""Test MaxScore top-k search against brute-force scoring of every pair."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from citygauge.llm.maxscore import InvertedWindow, quantize_vectors, top_k
from tests.llm.corpus import create_df

SPARSE_SCHEMA = "id long, terms array<long>, weights array<long>"


def brute_force_top_k(queries, candidates, k, exclude_self=False):
    hits = []
    for query_id, query in queries.items():
        scored = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                candidate_id,
            )
            for candidate_id, vector in candidates.items()
            if not (exclude_self and candidate_id == query_id)
        )
        hits += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


def create_sparse_df(spark, vectors, extra_rows=()):
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    return create_df(spark, [*rows, *extra_rows], SPARSE_SCHEMA)


def test_dense_vectors_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    vectors = dict(enumerate((rng.normal(size=(900, 12)) / 3).tolist(), -100))
    vectors |= {vec_id: vectors[0] for vec_id in range(300, 600)}
    vectors |= {1000: [0.0] * 12, 1020: [], 1040: [0.5, -0.5], 1060: [1e6] * 12}
    vectors |= {1080: [2e7, *vectors[1][1:]], 1100: [0.0, -3e8]}
    invalid_rows = [
        (2000, None),
        (2020, [None] * 12),
        (2040, [math.nan] * 12),
        (None, [1.0] * 12),
    ]
    invalid_rows += [(2060, [math.inf] * 12)]
    rows = [*vectors.items(), *invalid_rows, (20, vectors[20])]
    df = quantize_vectors(
        create_df(spark, rows, "vec_id long, embedding array<double>"), 64
    )

    hits = top_k(df.where("id % 20 = 0"), df, 7, skip_own_id=True)

    sparse = {
        i: dict(enumerate(math.floor(64 * x) for x in xs)) for i, xs in vectors.items()
    }
    queries = {vec_id: vector for vec_id, vector in sparse.items() if vec_id % 20 == 0}
    assert sorted(map(tuple, hits.collect())) == brute_force_top_k(
        queries, sparse, 7, True
    )


def test_sparse_vectors_across_multiple_shards_and_blocks(spark):
    rng = random.Random(1)

    def generate_vector(size):
        terms = {int(rng.paretovariate(0.5)) for _ in range(size)}
        return {term: rng.randint(-3, 3 + min(term, 20)) for term in terms}

    candidates = {vec_id: generate_vector(rng.randint(0, 12)) for vec_id in range(1200)}
    queries = {vec_id: generate_vector(rng.randint(0, 14)) for vec_id in range(400)}
    malformed_rows = [(5000, [1, 2], [1]), (5001, [None], [1]), (5002, [1], None)]
    dfs = create_sparse_df(spark, queries), create_sparse_df(
        spark, candidates, malformed_rows
    )
    hits = top_k(*dfs, 5, block_postings=1000)
    assert sorted(map(tuple, hits.collect())) == brute_force_top_k(
        queries, candidates, 5
    )


def test_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = {1: {1: 2**29 + 1}, 2: {1: -(2**29) - 1}}
    df = create_sparse_df(spark, vectors)
    assert sorted(map(tuple, top_k(df, df, 9).collect())) == brute_force_top_k(
        vectors, vectors, 9
    )
    assert top_k(df, df.limit(0), 9).count() == top_k(df.limit(0), df, 9).count() == 0


def test_large_weights_are_exact_and_raise_only_on_actual_overflow(spark):
    vectors = {
        1: {1: 2**62, 2: 2**62},
        2: {1: 2**40, 2: -(2**40)},
        3: {1: 1},
        4: {2: -1, 3: 5},
    }
    df = create_sparse_df(spark, vectors)
    hits = top_k(df, df, 9, skip_own_id=True)
    assert sorted(map(tuple, hits.collect())) == brute_force_top_k(
        vectors, vectors, 9, True
    )
    with pytest.raises(Exception, match="overflows 64 bits"):
        top_k(df, df, 9).collect()
    with pytest.raises(Exception, match="overflows a 64-bit weight"):
        quantize_vectors(
            create_df(spark, [(1, [1e30])], "vec_id long, embedding array<double>"), 64
        ).collect()


def test_non_essential_term_is_probed_only_for_competitive_candidates(monkeypatch):
    terms = [[0, 1] if vec_id % 100 == 0 else [0] for vec_id in range(1000)]
    weights = [[1, 50][: len(vector_terms)] for vector_terms in terms]
    window = InvertedWindow(
        pa.table({"id": range(1000), "terms": terms, "weights": weights})
    )
    probed, original_probe = set(), window.probe

    def spy_probe(posting_lists, query, positions):
        probed.update(positions.tolist())
        return original_probe(posting_lists, query, positions)

    monkeypatch.setattr(window, "probe", spy_probe)
    _, ids, scores = window.above(
        np.array([[0, 1]]), np.array([[1, 1]]), np.array([10])
    )
    assert set(ids) == probed == set(range(0, 1000, 100))
    assert set(scores) == {51}
