"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Candidates are shuffled once, into one shard per core. Queries are then broadcast in blocks of
bounded size and scored against each shard. A task scans its shard in windows of ascending ids. In
each window, query terms whose combined upper bounds can't exceed the query's k-th best score are
non-essential. Only the postings of essential terms are traversed. Non-essential terms are then
probed in descending order of upper bound, until the candidate is pruned or fully scored. Spark
merges the per-shard results.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citygauge.llm.batches import slice_by_size, concat_ranges, find_run_offsets
from citygauge.session import materialize

# 64-bit sums are safe while no partial score can exceed this. Above it, Python integers are used.
_MAX_SAFE_SCORE = 2.0**61

_NO_SCORE = -(2**62)
_FIRST_WINDOW, _LARGEST_WINDOW = 128, 4096
_QUERIES_AT_ONCE = 128
_QUERY_TERMS_AT_ONCE = 1 << 16


def quantize_vectors(
    vectors: DataFrame,
    scale: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to ``(id, terms, weights)``; term i gets ``floor(scale * x[i])``.

    Vectors that are null or contain a null or non-finite component are dropped. A weight that
    overflows 64 bits raises an error.
    """

    def quantize(x: Column) -> Column:
        # Catalyst may evaluate this before the filter that drops non-finite vectors.
        quantized = F.when(F.abs(x * scale) < 2.0**63, F.floor(x * scale))
        return quantized.when(
            F.abs(x) < math.inf, F.raise_error("a value overflows a 64-bit weight")
        )

    typed_df = vectors.select(
        F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    return typed_df.where(F.forall("vector", lambda x: F.abs(x) < math.inf)).select(
        "id",
        F.transform("vector", lambda _, index: index).alias("terms"),
        F.transform("vector", quantize).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_postings: int = 1 << 20,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for up to `k` top-scoring candidates per query.

    Both inputs contain sparse vectors: an ``id``, distinct integer ``terms`` and their signed
    integer ``weights``. Other columns are ignored. Ties are broken by the smaller id, and
    candidates that share no term with a query, including empty ones, score 0. Rows with any null
    or with mismatched array lengths are dropped, and rows are deduplicated deterministically by
    id. If either input is empty, so is the result. Scores are exact for weights of any magnitude,
    and a score that overflows 64 bits raises an error. Each broadcast block contains about
    `block_postings` query terms.
    """
    spark = queries.sparkSession
    n_shards = spark.sparkContext.defaultParallelism
    queries = materialize(_shard_vectors(queries, n_shards))
    shards = _shard_vectors(candidates, n_shards)
    n_postings = queries.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    n_blocks = math.ceil(n_postings / block_postings)
    if n_blocks > 1:
        shards = materialize(shards)

    results = []
    for block_idx in range(n_blocks):
        block_df = queries.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block_idx)
        query_block = spark.sparkContext.broadcast(block_df.toArrow())
        results.append(_search(query_block, shards, k, skip_own_id))
        if n_blocks > 1:
            results[-1] = materialize(results[-1])
            query_block.destroy()
    return reduce(DataFrame.union, results)


def _shard_vectors(vectors: DataFrame, n_shards: int) -> DataFrame:
    """Drop invalid vectors, deduplicate by id, and partition into shards sorted by id."""
    typed_df = vectors.select(
        F.col("id").cast("long"),
        F.col("terms").cast("array<long>"),
        F.col("weights").cast("array<long>"),
    )
    is_valid = (
        "size(terms) = size(weights) AND forall(terms || weights, x -> x IS NOT NULL)"
    )
    row_num = F.row_number().over(Window.partitionBy("id").orderBy("terms", "weights"))
    sharded_df = (
        typed_df.dropna()
        .where(is_valid)
        .repartition(n_shards, "id")
        .withColumn("nth", row_num)
    )
    return sharded_df.where("nth = 1").drop("nth").sortWithinPartitions("id")


def _search(
    query_block: Broadcast, shards: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.maximum(
            _flatten_postings(query_block.value)[0],
            _QUERY_TERMS_AT_ONCE // _QUERIES_AT_ONCE,
        )
        chunks = slice_by_size(costs, _QUERY_TERMS_AT_ONCE)
        trackers = [
            _TopKTracker(query_block.value[chunk], k, skip_own_id) for chunk in chunks
        ]
        for window in _iter_windows(batches):
            for tracker in trackers:
                tracker.meet(window)
        for tracker in trackers:
            yield pa.record_batch(
                list(tracker.hits()), names=["query_id", "id", "score"]
            )

    hits_df = shards.mapInArrow(search_shard, "query_id long, id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _flatten_postings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    sizes = terms.value_lengths().to_numpy()
    return sizes, terms.flatten().to_numpy(), weights.flatten().to_numpy()


class InvertedWindow:
    """An inverted index over a window of consecutive candidates.

    A posting list that covers at least a quarter of the window is also stored as a dense row of
    weights, which is traversed by matrix multiplication and probed by direct indexing. The last
    list is an empty sentinel for all terms that are missing from the window.
    """

    def __init__(self, table: pa.Table):
        self.ids = table["id"].to_numpy()
        sizes, terms, weights = _flatten_postings(table)
        order = np.argsort(terms, kind="stable")
        self._places = np.repeat(np.arange(len(table)), sizes)[order]
        self._weights = np.append(weights[order], 0)
        self._starts = find_run_offsets(terms[order])
        self._sizes = np.diff(self._starts, append=len(terms))
        self._terms = terms[order][self._starts[:-1]]
        self._highest = np.maximum(np.maximum.reduceat(self._weights, self._starts), 0)
        self._lowest = np.minimum(np.minimum.reduceat(self._weights, self._starts), 0)
        self._largest = np.maximum(self._highest, -self._lowest.astype(float))

        list_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        self._keys = np.append(
            list_ids * len(table) + self._places, len(self._sizes) * len(table)
        )
        is_dense = self._sizes * 4 >= len(table)
        self._row_of = np.cumsum(is_dense) * is_dense
        self._rows = np.zeros((is_dense.sum() + 1, len(table)), np.int64)
        self._rows[self._row_of[list_ids], self._places] = self._weights[:-1]
        self._rows[0] = 0

    def above(
        self, terms: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that score above each query's threshold.

        `terms` and `weights` have one row per query, padded with zero weights. The result has
        three rows: query index, candidate id and score.
        """
        list_ids = self._lists_of(terms)
        bounds = np.maximum(
            weights * self._highest[list_ids], weights * self._lowest[list_ids]
        )
        order = np.argsort(bounds, axis=1)
        list_ids, weights, bounds = (
            np.take_along_axis(x, order, 1) for x in (list_ids, weights, bounds)
        )

        # cum_bounds[q, n] is an upper bound on the score from query q's n lowest-bound terms.
        cum_bounds = np.pad(
            np.cumsum(bounds, axis=1, dtype=float), ((0, 0), (1, 0))
        ) * (1 + 1e-9)
        cum_bounds = np.minimum(cum_bounds, _MAX_SAFE_SCORE).astype(np.int64)
        n_nonessential = (cum_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)
        cutoffs = thresholds[:, None] - cum_bounds

        scores = self.traverse(
            list_ids, weights * (np.arange(terms.shape[1]) >= n_nonessential[:, None])
        )
        query_idx, candidate_idx = np.nonzero(
            scores > np.take_along_axis(cutoffs, n_nonessential[:, None], 1)
        )
        score = scores[query_idx, candidate_idx]
        n_remaining = n_nonessential
        results = [np.empty((3, 0), np.int64)]
        all_queries = np.arange(len(terms))
        while len(query_idx):
            done = np.flatnonzero((n_remaining == 0)[query_idx])
            results.append(
                np.stack([query_idx[done], self.ids[candidate_idx[done]], score[done]])
            )
            next_cutoffs = np.where(
                n_remaining > 0, cutoffs[all_queries, n_remaining - 1], -_NO_SCORE
            )
            n_remaining = np.maximum(n_remaining - 1, 0)
            probed_weights = self.probe(
                list_ids[all_queries, n_remaining], query_idx, candidate_idx
            )
            score += weights[all_queries, n_remaining][query_idx] * probed_weights
            competitive = np.flatnonzero(score > next_cutoffs[query_idx])
            query_idx = query_idx[competitive]
            candidate_idx = candidate_idx[competitive]
            score = score[competitive]
        return np.concatenate(results, axis=1)

    def may_overflow(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a mask of the queries whose scores could overflow in `above` for this window."""
        products = np.abs(weights, dtype=float) * self._largest[self._lists_of(terms)]
        return products.sum(axis=1) >= _MAX_SAFE_SCORE * (1 - 1e-9)

    def unbounded_scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score one query against every candidate using Python integers, without pruning."""
        list_ids = self._lists_of(terms)
        scores = np.zeros(len(self.ids), object)
        postings = concat_ranges(self._starts[list_ids], self._sizes[list_ids])
        products = (
            np.repeat(weights, self._sizes[list_ids]).astype(object)
            * self._weights[postings]
        )
        np.add.at(scores, self._places[postings], products)
        return scores

    def _lists_of(self, terms: np.ndarray) -> np.ndarray:
        list_ids = np.searchsorted(self._terms, terms)
        list_ids[np.append(self._terms, 0)[list_ids] != terms] = len(self._terms)
        return list_ids

    def traverse(self, list_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score every query-candidate pair over the posting lists with a nonzero query weight."""
        dense_weights = np.zeros((len(weights), len(self._rows)), np.int64)
        query_idx, term_idx = np.nonzero(weights)
        list_ids = list_ids[query_idx, term_idx]
        weights = weights[query_idx, term_idx]
        np.add.at(dense_weights, (query_idx, self._row_of[list_ids]), weights)
        # Multiplication is much faster in float64, which is exact below 2^53.
        score_bound = (
            np.abs(dense_weights, dtype=float).sum(axis=1).max() * self._largest.max()
        )
        dtype = np.float64 if score_bound < 2**53 else np.int64
        scores = (dense_weights.astype(dtype) @ self._rows.astype(dtype)).astype(
            np.int64
        )

        sizes = self._sizes[list_ids] * (self._row_of[list_ids] == 0)
        postings = concat_ranges(self._starts[list_ids], sizes)
        products = np.repeat(weights, sizes) * self._weights[postings]
        np.add.at(
            scores, (np.repeat(query_idx, sizes), self._places[postings]), products
        )
        return scores

    def probe(
        self, list_ids: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Look up each candidate's weight in its query's posting list, or 0 if it is absent."""
        weights = self._rows.ravel()[
            (self._row_of[list_ids] * len(self.ids))[query_idx] + candidate_idx
        ]
        sparse_idx = np.flatnonzero((self._row_of[list_ids] == 0)[query_idx])
        keys = (
            list_ids[query_idx[sparse_idx]] * len(self.ids) + candidate_idx[sparse_idx]
        )
        posting_idx = np.searchsorted(self._keys, keys)
        weights[sparse_idx] = self._weights[posting_idx] * (
            self._keys[posting_idx] == keys
        )
        return weights


def _iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[InvertedWindow]:
    """Yield windows of growing size, so a pruning threshold exists before most are scored."""
    n_seen = 0
    for batch in batches:
        while len(batch):
            size = min(max(n_seen, _FIRST_WINDOW), _LARGEST_WINDOW, len(batch))
            yield InvertedWindow(pa.table(batch[:size]))
            batch, n_seen = batch[size:], n_seen + size


class _TopKTracker:
    """Tracks the top `k` candidates seen so far for each query in a small group."""

    def __init__(self, queries: pa.Table, k: int, skip_own_id: bool):
        self._ids = queries["id"].to_numpy()
        self._k = k
        self._skip_own_id = skip_own_id
        sizes, terms, weights = _flatten_postings(queries)
        self._terms, self._weights = np.zeros(
            (2, len(sizes), max(sizes.max(), 1)), np.int64
        )
        indices = np.repeat(np.arange(len(sizes)), sizes), concat_ranges(0, sizes)
        self._terms[indices], self._weights[indices] = terms, weights
        self._to_beat = np.full(len(sizes), _NO_SCORE)
        self._hits = np.empty((3, 0), np.int64)

    def meet(self, window: InvertedWindow) -> None:
        """Update each query's top k with the candidates in `window`.

        Ids ascend across windows, so a new candidate that only ties the k-th score is discarded.
        """
        may_overflow = window.may_overflow(self._terms, self._weights)
        new_hits = window.above(
            self._terms, self._weights * ~may_overflow[:, None], self._to_beat
        )
        parts = [
            self._hits,
            new_hits[:, ~may_overflow[new_hits[0]] & self._is_candidate(*new_hits[:2])],
        ]
        for query_idx in np.flatnonzero(may_overflow):
            candidate_idx = np.flatnonzero(self._is_candidate(query_idx, window.ids))
            scores = window.unbounded_scores(
                self._terms[query_idx], self._weights[query_idx]
            )[candidate_idx]
            if (np.abs(scores) >= 2**63).any():
                raise OverflowError(
                    f"a score of query {self._ids[query_idx]} overflows 64 bits"
                )
            query_hits = (
                np.full(len(candidate_idx), query_idx),
                window.ids[candidate_idx],
                scores.astype(np.int64),
            )
            parts.append(np.stack(query_hits))
        hits = np.hstack(parts)
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        rank = concat_ranges(1, np.bincount(hits[0]))
        self._hits = hits[:, rank <= self._k]
        query_idx, _, kth_score = hits[:, rank == self._k]
        self._to_beat[query_idx] = np.maximum(kth_score, _NO_SCORE)

    def _is_candidate(self, query_idx: int | np.ndarray, ids: np.ndarray) -> np.ndarray:
        return (self._ids[query_idx] != ids) | (not self._skip_own_id)

    def hits(self) -> np.ndarray:
        """Return the current top-k hits as three rows: query id, candidate id and score."""
        return np.vstack([self._ids[self._hits[0]], self._hits[1:]])
