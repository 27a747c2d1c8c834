"""Trains a GRU language model on a full corpus and scores complete documents.

Documents are tokenized by the `words` module and terminated with an end token. Spark counts every
token. The network's vocabulary holds the most frequent ones plus a single token for all rare words,
whose probability is split among them by their counts. The model is therefore a proper distribution
over an open vocabulary.

Training runs for one epoch, split into a few stages. In each stage, every replica trains on its
partition with truncated backpropagation, and the parameters are then averaged (McDonald, Hall and
Mann, 2010). A hash of each document determines its stage, replica and training order, so the result
does not depend on how the input is partitioned.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.llm.batches import (
    flat,
    slice_by_size,
    small_batches,
    count_values,
    slice_texts_by_bytes,
)
from citygauge.llm.gru import END, Gru, GruSettings
from citygauge.llm.skew import salted_join
from citygauge.llm.words import sanitize_text, fingerprint_words
from citygauge.session import materialize, spread

RARE_TOKEN = END + 1
_FIRST_WORD_TOKEN = RARE_TOKEN + 1

# Fingerprint reserved for the end token.
_END_FINGERPRINT = 0
_TOKENS_PER_BATCH = 1 << 21
_TEXT_BYTES_PER_BATCH = 8 << 20
_HASH_BYTES_PER_BATCH = 128 << 10
# Tree aggregation fan-in: the driver merges at most this many partial sums, a task about as many.
_SUM_BATCH_SIZE = 16
_WEIGHTED_PARAMS_SCHEMA = "n_tokens long, weighted binary"


@dataclass(frozen=True)
class Vocabulary:
    """Token counts of the training corpus.

    `frequent` broadcasts the fingerprints and counts of a bounded number of tokens: the end token,
    then words by descending frequency. `counts` is the full ``(word, n)`` table.
    """

    counts: DataFrame
    frequent: Broadcast
    n_tokens: int
    n_distinct: int

    @classmethod
    def count(cls, texts: DataFrame, n_frequent: int) -> "Vocabulary":
        """Count the tokens in the ``text`` column."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fingerprints in _iter_token_streams(batches):
                yield pa.record_batch(
                    list(count_values(fingerprints)), names=["word", "n"]
                )

        partial_counts = texts.select("text").mapInArrow(
            count_partition, "word long, n long"
        )
        counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        is_end = F.col("word") == _END_FINGERPRINT
        totals = counts.agg(
            F.sum("n"), F.count("*"), F.sum(F.when(is_end, F.col("n")))
        ).first()
        n_tokens, n_distinct, n_ends = (total or 0 for total in totals)

        # Find the count cutoff so tasks send only top-k candidates. There are few distinct counts.
        words = counts.where(~is_end)
        histogram = (
            words.groupBy("n").count().orderBy(F.desc("n")).limit(n_frequent).toArrow()
        )
        cutoffs = histogram["n"].to_numpy()[
            np.cumsum(histogram["count"].to_numpy()) >= n_frequent
        ]
        words = words.where(F.col("n") >= int(cutoffs.max(initial=0)))
        top_words = words.orderBy(F.desc("n"), "word").limit(n_frequent).toArrow()
        frequent = np.append(_END_FINGERPRINT, top_words["word"]), np.append(
            n_ends, top_words["n"]
        )
        frequent = texts.sparkSession.sparkContext.broadcast(frequent)
        return cls(counts, frequent, n_tokens, n_distinct)

    def smoothed_counts(self, n_tokens: int) -> np.ndarray:
        """Return add-0.5 smoothed counts for a network vocabulary of at most `n_tokens` tokens.

        `RARE_TOKEN` gets the total for all words outside that vocabulary, plus one unseen word.
        """
        known_counts = self.frequent.value[1][: n_tokens - 1] + 0.5
        return np.insert(
            known_counts, RARE_TOKEN, max(self.smoothed_total - known_counts.sum(), 0.5)
        )

    @property
    def smoothed_total(self) -> float:
        """The sum of the smoothed counts."""
        return self.n_tokens + 0.5 * (self.n_distinct + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the token counts of its training corpus."""

    vocabulary: Vocabulary
    settings: GruSettings
    vector: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: GruSettings = GruSettings(),
        stage_shares: Sequence[int] = (1, 3, 6),
        n_frequent: int = 1 << 18,
        min_task_tokens: int = 1 << 20,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "LanguageModel":
        """Train on every row of `docs`, including duplicates. Null texts are treated as empty.

        `stage_shares` gives the relative number of documents in each stage, and parameters are
        averaged after each. A stage uses one replica per `min_task_tokens` tokens, because
        averaging undertrained replicas hurts quality. Counts for the `n_frequent` most frequent
        words are broadcast, and the rest are joined. Empty input produces a model with no known
        words. The id column is optional and only spreads duplicate texts across replicas.
        """
        hash_cols = [name for name in (id_col, text_col) if name in docs.columns]
        texts = docs.select(
            F.xxhash64(*hash_cols).alias("lot"), sanitize_text(text_col).alias("text")
        )
        vocabulary = Vocabulary.count(spread(texts), max(n_frequent, settings.n_tokens))
        params = settings.initial_vector(
            vocabulary.smoothed_counts(settings.n_tokens), seed
        )

        stage_bucket = F.pmod("lot", F.lit(sum(stage_shares)))
        first_bucket = 0
        with small_batches(docs.sparkSession):
            for share in stage_shares:
                stage_texts = texts.where(
                    stage_bucket.between(first_bucket, first_bucket + share - 1)
                )
                n_tokens = vocabulary.n_tokens * share // sum(stage_shares)
                n_replicas = max(n_tokens // min_task_tokens, 1)
                params = _train_and_average(
                    stage_texts, n_replicas, vocabulary.frequent, settings, params
                )
                first_bucket += share
        return cls(vocabulary, settings, params)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, unigram_score, score)`` for each full text.

        The scores are log10 probabilities under the add-0.5 smoothed unigram model and under the
        network. Known tokens are those seen in training. A null or empty text consists of only the
        end token. Every row is scored, including duplicates and rows with a null id. Extra columns
        are ignored. Empty input produces no rows.
        """
        settings = self.settings
        params = self.vector
        frequent = self.vocabulary.frequent

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network, (frequent_fingerprints, counts) = (
                Gru(settings, params),
                frequent.value,
            )
            index = pd.Index(frequent_fingerprints)
            # The last entries are placeholders for words whose counts are joined in later.
            is_known = np.append(counts > 0, 0)
            log_counts = np.append(np.log10(counts + 0.5), 0)
            for batch in batches:
                for sub_batch in _batch_by_length(batch):
                    fingerprints, offsets = _fingerprint_tokens(sub_batch["text"])
                    ranks = index.get_indexer(fingerprints)
                    token_ids = _ranks_to_token_ids(ranks, settings)
                    starts = offsets[:-1]
                    is_rare = token_ids == RARE_TOKEN
                    unmatched = np.flatnonzero(ranks < 0)
                    unmatched_offsets = np.searchsorted(unmatched, offsets)
                    yield pa.record_batch(
                        {
                            "doc_id": sub_batch["doc_id"],
                            "n_tokens": np.diff(offsets),
                            "n_known": np.add.reduceat(is_known[ranks], starts),
                            "n_rare": np.add.reduceat(is_rare, starts, dtype=np.int64),
                            "all_counts": np.add.reduceat(log_counts[ranks], starts),
                            "rare_counts": np.add.reduceat(
                                log_counts[ranks] * is_rare, starts
                            ),
                            "network": network.log_likelihoods(token_ids, offsets)
                            / math.log(10),
                            "others": pa.ListArray.from_arrays(
                                unmatched_offsets, fingerprints[unmatched]
                            ),
                        }
                    )

        texts = docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        partial_scores = spread(texts).mapInArrow(
            score_partition,
            "doc_id long, n_tokens long, n_known long, n_rare long, all_counts double,"
            " rare_counts double, network double, others array<long>",
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )

        # Salt the join, because a word that was rare in training may be a hot key in this input.
        unmatched_words = partial_scores.select(
            "row", F.explode("others").alias("word")
        )
        by_row = salted_join(
            unmatched_words, self.vocabulary.counts, ["word"], "left"
        ).groupBy("row")
        unmatched_totals = by_row.agg(
            F.count("n").alias("rest_known"),
            F.expr("sum(log10(coalesce(n, 0) + 0.5D)) AS rest"),
        )
        log_total = math.log10(self.vocabulary.smoothed_total)
        log_rare = math.log10(
            self.vocabulary.smoothed_counts(settings.n_tokens)[RARE_TOKEN]
        )
        combined = (
            partial_scores.drop("others")
            .join(unmatched_totals, "row", "left")
            .fillna(0, ["rest_known", "rest"])
        )
        return combined.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + rest_known AS n_known",
            f"all_counts + rest - n_tokens * {log_total!r}D AS unigram_score",
            f"network + rare_counts + rest - n_rare * {log_rare!r}D AS score",
        )


def _batch_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Batch texts of similar length, since a batch takes as many steps as its longest text."""
    sizes = np.diff(flat(batch["text"])[0]) + 1
    order = np.argsort(-sizes, kind="stable")
    return (
        batch.take(order[text_slice])
        for text_slice in slice_by_size(sizes[order], _TEXT_BYTES_PER_BATCH)
    )


def _fingerprint_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all tokens, including end tokens, and each text's offsets."""
    fingerprints = []
    offsets = [np.zeros(1, np.int64)]
    for text_slice in slice_texts_by_bytes(texts, _HASH_BYTES_PER_BATCH):
        words, word_offsets = fingerprint_words(texts[text_slice])
        fingerprints.append(
            np.insert(words.view(np.int64), word_offsets[1:], _END_FINGERPRINT)
        )
        offsets.append(offsets[-1][-1] + np.cumsum(np.diff(word_offsets) + 1))
    return np.concatenate(fingerprints), np.concatenate(offsets)


def _iter_token_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield token fingerprints in chunks whose sizes do not depend on input batch boundaries."""
    buffer = []
    for batch in batches:
        for text_slice in slice_texts_by_bytes(batch["text"]):
            buffer.append(_fingerprint_tokens(batch["text"][text_slice])[0])
            while sum(map(len, buffer)) > _TOKENS_PER_BATCH:
                chunk, *buffer = np.split(np.concatenate(buffer), [_TOKENS_PER_BATCH])
                yield chunk
    if buffer:
        yield np.concatenate(buffer)


def _ranks_to_token_ids(ranks: np.ndarray, settings: GruSettings) -> np.ndarray:
    """Map indices into `Vocabulary.frequent` to network token ids. -1 marks a missing word."""
    token_ids = np.concatenate(
        [[END], np.arange(_FIRST_WORD_TOKEN, settings.n_tokens), [RARE_TOKEN]]
    )
    return token_ids[np.minimum(ranks, len(token_ids) - 1)]


def _train_and_average(
    texts: DataFrame,
    n_replicas: int,
    frequent: Broadcast,
    settings: GruSettings,
    params: np.ndarray,
) -> np.ndarray:
    """Train each replica starting from `params` and average the results, weighted by tokens."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Gru(settings, params.copy())
        n_tokens = 0
        index = pd.Index(frequent.value[0][: settings.n_tokens])
        for fingerprints in _iter_token_streams(batches):
            network.learn(
                _ranks_to_token_ids(index.get_indexer(fingerprints), settings)
            )
            n_tokens += len(fingerprints)
        yield from emit_partial_sum(
            n_tokens, network.vector.astype(np.float64) * n_tokens
        )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_tokens, weighted_sum = 0, np.zeros(len(params))
        for batch in batches:
            for row in batch.to_pylist():
                n_tokens += row["n_tokens"]
                weighted_sum += np.frombuffer(row["weighted"])
        yield from emit_partial_sum(n_tokens, weighted_sum)

    def emit_partial_sum(
        n_tokens: int, weighted_sum: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        if n_tokens:
            yield pa.record_batch(
                {"n_tokens": [n_tokens], "weighted": [weighted_sum.tobytes()]}
            )

    replica_id = F.pmod(F.xxhash64("lot"), F.lit(n_replicas)).cast("int")
    partitioned = texts.repartitionById(n_replicas, replica_id).sortWithinPartitions(
        "lot"
    )
    partial_sums, n_partitions = (
        partitioned.mapInArrow(train_partition, _WEIGHTED_PARAMS_SCHEMA),
        n_replicas,
    )
    while n_partitions > _SUM_BATCH_SIZE:
        n_partitions = math.ceil(n_partitions / _SUM_BATCH_SIZE)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            merge_partial_sums, _WEIGHTED_PARAMS_SCHEMA
        )
    partial_sums = partial_sums.collect()
    if not partial_sums:
        return params
    weighted_sum = sum(np.frombuffer(row.weighted) for row in partial_sums)
    return (weighted_sum / sum(row.n_tokens for row in partial_sums)).astype(
        params.dtype
    )
