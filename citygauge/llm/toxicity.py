"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

A sentence is scored as the maximum over its sliding windows of one to four words. An insult
therefore scores the same in a text of any length, and may consist of individually harmless words.
The SVM is trained on labelled sentences: every window of a clean sentence must be classified as
clean, and a toxic sentence must have at least one toxic window, its witness (Andrews et al.,
"Support vector machines for multiple-instance learning", 2002). Windows also serve as the kernel
landmarks.

The initial witnesses are windows that rarely occur outside toxic rows. After each fit, training
adds the top window of each toxic row if its margin is positive, and the clean windows with the
highest margins (hard negative mining). Labelled rows may also be whole documents.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citygauge.llm.batches import (
    GOLDEN_RATIO_64,
    WorkerLocal,
    concat_ranges,
    release_memory,
    count_values,
    slice_texts_by_bytes,
)
from citygauge.llm.letter_stream import LetterStream, letter_table
from citygauge.llm.string_kernel import KernelMachine, SubsequenceKernel
from citygauge.llm.words import iter_shingle_sets, sanitize_text
from citygauge.session import materialize

WINDOW_WORDS = 4

_WORDS_PER_BATCH = 4096
_STEM_LENGTHS = (4, 5, 6, 7)

# Minimum ratio of an initial witness's frequency in toxic rows to its frequency in clean rows.
_MIN_LIFT = 25
_MINING_PASSES = 4
_SCORE_SLOPE = 3.0
_SVM_MODEL_SCHEMA = pa.schema(
    {
        "subsequences": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
        "bias": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM that scores text columns for toxicity."""

    machine: KernelMachine

    @classmethod
    def fit(
        cls,
        sample_df: DataFrame,
        kernel: SubsequenceKernel = SubsequenceKernel(),
        n_landmarks: int = 1024,
        cost: float = 10.0,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train a model in a single task on a bounded sample of sentences or documents.

        `sample_df` has a ``text`` column and a boolean ``toxic`` column, as returned by
        `sample_labelled_texts`. Duplicates and near-duplicates count once. If no feature separates
        the two classes, for example when one is missing, the model classifies everything as clean.
        """

        def train_svm(table: pa.Table) -> pa.Table:
            release_memory()
            texts = table["text"].combine_chunks()
            order = np.argsort(table["lot"].to_numpy())
            is_toxic = table["toxic"].to_numpy()[order]
            class_texts = (
                _drop_near_duplicates(texts.take(order[mask]))
                for mask in (is_toxic, ~is_toxic)
            )
            svm = TrainingCorpus(*class_texts).train(kernel, n_landmarks, cost, seed)
            columns = [[svm.subsequences], [svm.weights], [svm.bias]]
            return pa.table(columns, schema=_SVM_MODEL_SCHEMA)

        training_df = sample_df.select(
            "toxic", sanitize_text("text").alias("text")
        ).dropna()
        single_group = training_df.withColumn("lot", F.xxhash64("text")).groupBy()
        model_rows = single_group.applyInArrow(
            train_svm, from_arrow_schema(_SVM_MODEL_SCHEMA)
        ).collect()
        subsequences, weights, bias = model_rows[0] if model_rows else ([], [], -1.0)
        return cls(
            KernelMachine(
                kernel, np.array(subsequences, np.int64), np.array(weights), bias
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1 for each text, with the decision boundary at 0.5.

        A text that is null, empty or has no letters scores 0. Identical texts get the same score.
        """
        is_letter = WorkerLocal(SparkSession.active(), letter_table)

        def score_batch(texts: pa.Array) -> pa.Array:
            max_margins = np.full(len(texts), -np.inf)
            for chunk in slice_texts_by_bytes(texts):
                stream = LetterStream.of(texts[chunk], is_letter.get())
                for word_indices, margins in _compute_window_margins(
                    self.machine, stream, 0, len(stream.rows)
                ):
                    np.maximum.at(
                        max_margins[chunk],
                        stream.rows[word_indices],
                        margins.max(axis=0),
                    )
            return pa.array(0.5 + 0.5 * np.tanh(0.5 * _SCORE_SLOPE * max_margins))

        # Marked non-deterministic so that Catalyst doesn't repeat the call inside filters.
        return F.arrow_udf(score_batch, "double").asNondeterministic()(
            sanitize_text(text)
        )


def sample_labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 50_000,
    max_toxic_bytes: int = 4 << 20,
    max_clean_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Sample whole texts as ``(text, toxic)`` training rows, within per-class row and byte limits.

    Sampling is pseudo-random and depends only on the ids. Rows with a null id, text or label are
    dropped, duplicate rows count once, and an id with conflicting labels is treated as toxic. Only
    the sampled texts are ever shuffled.
    """
    texts_df = docs_df.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).dropna()
    doc_labels_df = labels_df.select(id_col, F.col(label_col).cast("boolean")).toDF(
        "id", "toxic"
    )
    doc_labels_df = (
        doc_labels_df.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    sizes_df = texts_df.groupBy("id").agg(F.sum(F.octet_length("text")).alias("size"))
    candidates_df = materialize(
        sizes_df.join(doc_labels_df, "id").withColumn("lot", F.xxhash64("id"))
    )

    class_samples = []
    for is_toxic, max_bytes in (True, max_toxic_bytes), (False, max_clean_bytes):
        class_df = candidates_df.where(
            (F.col("toxic") == is_toxic) & (F.col("size") <= max_bytes)
        )
        sample = class_df.orderBy("lot").limit(max_rows).toArrow()
        class_samples.append(
            sample.filter(pa.array(np.cumsum(sample["size"].to_numpy()) <= max_bytes))
        )
    ids_df = docs_df.sparkSession.createDataFrame(
        pa.concat_tables(class_samples), candidates_df.schema
    )
    return texts_df.join(F.broadcast(ids_df), "id").select("text", "toxic")


def _compute_window_margins(
    svm: KernelMachine, stream: LetterStream, start_word: int, stop_word: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of start word indices and their window margins, one row per window length."""
    for batch_start in range(start_word, stop_word, _WORDS_PER_BATCH):
        word_indices = np.arange(
            batch_start, min(batch_start + _WORDS_PER_BATCH, stop_word)
        )
        last_indices = word_indices + np.arange(WINDOW_WORDS)[:, None]
        is_valid = (last_indices < stop_word) & (
            stream.rows.take(last_indices, mode="clip") == stream.rows[word_indices]
        )
        starts = stream.cuts[word_indices]
        stops = stream.cuts[np.minimum(last_indices + 1, stop_word)] + 1
        codes = stream.codes[starts[0] : stops[-1, -1]]
        margins = svm.margins(codes, starts - starts[0], stops - starts[0])
        yield word_indices, np.where(is_valid, margins, -np.inf)


def _drop_near_duplicates(texts: pa.Array) -> pa.Array:
    """Drop texts for which most of the bottom-k shingle sketch was seen in earlier texts.

    Near-duplicates would otherwise make their words look more predictive than they are.
    """
    is_new, seen = [], set()
    for shingles in iter_shingle_sets(texts, 5):
        sketch = shingles[:16].tolist()
        is_new.append(2 * len(seen.intersection(sketch)) <= len(sketch))
        seen.update(sketch)
    return texts.filter(pa.array(is_new, pa.bool_()))


class TrainingCorpus:
    """Labelled texts concatenated into a single word stream, with the toxic rows first."""

    def __init__(self, toxic_texts: pa.Array, clean_texts: pa.Array):
        texts = pa.concat_arrays([toxic_texts, clean_texts])
        is_letter = letter_table()
        chunks = list(slice_texts_by_bytes(texts))
        streams = [LetterStream.of(texts[chunk], is_letter) for chunk in chunks]
        self._stream = LetterStream.joined(streams, [chunk.start for chunk in chunks])
        self._n_toxic_rows = len(toxic_texts)
        self._n_words = len(self._stream.rows)
        self._n_toxic_words = int(np.searchsorted(self._stream.rows, len(toxic_texts)))
        # Labels may be noisy, so a window that overlaps an initial witness never counts as clean.
        self._is_witness = np.zeros(self._n_words + WINDOW_WORDS, bool)
        self._has_witness = np.zeros(len(texts), bool)

    def train(
        self, kernel: SubsequenceKernel, n_landmarks: int, cost: float, seed: int
    ) -> KernelMachine:
        """Train the SVM with hard negative mining.

        Most clean windows are far from the decision boundary, so only those near it are added.
        """
        toxic_counts, clean_counts, vocabulary = self._first_examples(n_landmarks)
        release_memory()
        if not toxic_counts or not clean_counts:
            return KernelMachine(kernel, np.empty(0, np.int64), np.empty(0), -1.0)
        seed_windows = [window for window, _ in toxic_counts.most_common()]
        n_obfuscations = min(2 * n_landmarks, 32 * len(seed_windows))
        toxic_counts |= Counter(
            _generate_obfuscations(toxic_counts, n_obfuscations, vocabulary, seed)
        )

        landmarks = (
            seed_windows[: n_landmarks // 2] + list(clean_counts)[: n_landmarks // 8]
        )
        for passes_left in reversed(range(_MINING_PASSES + 1)):
            examples = {
                window: toxic_counts[window]
                for window in sorted(toxic_counts - clean_counts)
            } | clean_counts
            labels = np.array(
                [-1.0 if window in clean_counts else 1.0 for window in examples]
            )
            costs = cost * (1 + np.log(list(examples.values())))
            svm = KernelMachine.fit(kernel, landmarks, list(examples), labels, costs)
            if passes_left:
                hard_negatives = self._hardest_clean(svm, 2 * n_landmarks)
                clean_counts, toxic_counts = (
                    clean_counts | hard_negatives,
                    toxic_counts | self._witnesses(svm),
                )
                new_landmarks = [
                    window for window in hard_negatives if window not in landmarks
                ]
                landmarks += new_landmarks[
                    : (n_landmarks - len(landmarks)) // passes_left
                ]
        return svm

    def _hardest_clean(self, svm: KernelMachine, max_windows: int) -> Counter:
        """Count the hard negatives: the distinct clean windows that violate the margin the most."""
        top_windows = np.empty((4, 0))
        clean_range = self._n_toxic_words, self._n_words
        for word_indices, margins in _compute_window_margins(
            svm, self._stream, *clean_range
        ):
            is_witness = self._is_witness[
                word_indices + np.arange(WINDOW_WORDS)[:, None]
            ]
            min_margin = (
                top_windows[0, 0] if top_windows.shape[1] == max_windows else -1
            )
            length_idx, pos = np.nonzero(
                (margins >= min_margin) & ~np.logical_or.accumulate(is_witness)
            )
            candidates = np.stack(
                [
                    margins[length_idx, pos],
                    word_indices[pos],
                    length_idx + 1,
                    np.ones(len(pos)),
                ]
            )
            candidates = np.hstack([top_windows, candidates])
            # Deduplicate by margin, since identical windows have exactly equal margins.
            _, unique_idx, inverse = np.unique(
                candidates[0], return_index=True, return_inverse=True
            )
            top_windows = np.vstack(
                [candidates[:3, unique_idx], np.bincount(inverse, candidates[3])]
            )[:, -max_windows:]
        ranked = top_windows[1:, ::-1].astype(np.int64).T.tolist()
        return Counter(
            {
                self._stream.window(start, n_words): count
                for start, n_words, count in ranked
            }
        )

    def _witnesses(self, svm: KernelMachine) -> Counter:
        """Count the highest-scoring window of each toxic row, if its margin is positive."""
        best_by_row = {}
        for word_indices, margins in _compute_window_margins(
            svm, self._stream, 0, self._n_toxic_words
        ):
            for length_idx, pos in np.argwhere(margins > 0).tolist():
                row = self._stream.rows[word_indices[pos]]
                candidate = (margins[length_idx, pos], word_indices[pos])
                best_by_row[row] = max(
                    best_by_row.get(row, ()), (*candidate, length_idx + 1)
                )
        return Counter(
            self._stream.window(start, n_words)
            for _, start, n_words in best_by_row.values()
        )

    def _first_examples(
        self, max_clean_words: int
    ) -> tuple[Counter, Counter, pa.Array]:
        """Return counts of the initial witnesses and most common clean words, and the vocabulary."""
        encoded = self._stream.words().dictionary_encode()
        if not 0 < self._n_toxic_words < self._n_words:
            return Counter(), Counter(), encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        chance_level = math.log(len(encoded.dictionary))
        evidence = self._word_evidence(word_ids, encoded.dictionary, chance_level)
        toxic_counts = self._as_witnesses(
            np.flatnonzero((evidence > chance_level + 4)[word_ids]), 1
        )
        # Try longer phrases first, since they identify toxic content more precisely than their parts.
        for n_words in range(WINDOW_WORDS, 1, -1):
            toxic_counts += self._as_witnesses(
                self._telling_phrases(word_ids, n_words), n_words
            )
        is_selected = self._explaining_the_rest(
            word_ids, evidence * (evidence > chance_level / 2)
        )
        toxic_counts += self._as_witnesses(np.flatnonzero(is_selected[word_ids]), 1)

        is_clean = ~self._is_witness[self._n_toxic_words : self._n_words]
        clean_ids, counts = count_values(word_ids[self._n_toxic_words :][is_clean])
        top_indices = np.argsort(-counts, kind="stable")[:max_clean_words]
        words = encoded.dictionary.take(clean_ids[top_indices]).to_pylist()
        windows = (f"{word.decode('utf-32-le')} " for word in words)
        return (
            toxic_counts,
            Counter(dict(zip(windows, counts[top_indices].tolist()))),
            encoded.dictionary,
        )

    def _as_witnesses(self, starts: np.ndarray, n_words: int) -> Counter:
        """Mark the windows beginning at `starts` as witnesses, and count those in toxic rows."""
        self._is_witness[concat_ranges(starts, np.full(len(starts), n_words))] = True
        starts = starts[starts < self._n_toxic_words]
        self._has_witness[self._stream.rows[starts]] = True
        return Counter(self._stream.window(start, n_words) for start in starts.tolist())

    def _word_evidence(
        self, word_ids: np.ndarray, vocabulary: pa.Array, chance_level: float
    ) -> np.ndarray:
        """Score each vocabulary word's association with toxic rows, directly or through its stem."""
        rows, term_ids = _distinct_pairs(self._stream.rows, word_ids)
        evidence = direct_evidence = self._evidence(rows, term_ids, len(vocabulary))
        # A word that is strongly predictive by itself says nothing about others with the same stem.
        is_counted = (direct_evidence <= 3 * chance_level)[term_ids]
        for length in _STEM_LENGTHS:
            stem_ids = (
                pc.binary_slice(vocabulary, 0, 4 + 4 * length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            pairs = _distinct_pairs(rows[is_counted], stem_ids[term_ids[is_counted]])
            evidence = np.maximum(
                evidence,
                self._evidence(*pairs, len(vocabulary))[stem_ids]
                * (direct_evidence > 0),
            )
        return evidence

    def _explaining_the_rest(
        self, word_ids: np.ndarray, evidence: np.ndarray
    ) -> np.ndarray:
        """Greedily select words with positive `evidence` to cover toxic rows that have no witness.

        In a large vocabulary some words correlate with toxic rows by chance, so weak evidence only
        counts if the word covers at least two such rows. Returns a mask over the vocabulary.
        """
        rows = self._stream.rows[: self._n_toxic_words]
        term_ids = word_ids[: self._n_toxic_words]
        is_candidate = ~self._has_witness[rows] & (evidence > 0)[term_ids]
        rows, term_ids = _distinct_pairs(rows[is_candidate], term_ids[is_candidate])
        is_selected = np.zeros(len(evidence), bool)
        while True:
            n_covered = np.bincount(term_ids, minlength=len(evidence))
            best_id = np.argmax(evidence * n_covered * (n_covered > 1))
            if n_covered[best_id] < 2:
                return is_selected
            is_selected[best_id], is_candidate = True, ~np.isin(
                rows, rows[term_ids == best_id]
            )
            rows = rows[is_candidate]
            term_ids = term_ids[is_candidate]

    def _telling_phrases(self, word_ids: np.ndarray, n_words: int) -> np.ndarray:
        """Return the start indices of n-grams associated with toxic rows that have no witness yet."""
        rows = self._stream.rows
        n_starts = max(self._n_words - n_words + 1, 0)
        hashes = np.zeros(n_starts, np.uint64)
        for offset in range(n_words):
            hashes *= GOLDEN_RATIO_64
            hashes += word_ids[offset : offset + n_starts].view(np.uint32)
        is_candidate = (rows[:n_starts] == rows[n_words - 1 :]) & ~self._has_witness[
            rows[:n_starts]
        ]

        toxic_hashes, counts = count_values(
            hashes[: self._n_toxic_words][is_candidate[: self._n_toxic_words]]
        )
        repeated_hashes = pa.array(toxic_hashes[counts > 1])
        ngram_ids = (
            pc.index_in(pa.array(hashes), repeated_hashes).fill_null(-1).to_numpy()
        )
        starts = np.flatnonzero(is_candidate & (ngram_ids >= 0))
        evidence = self._evidence(
            *_distinct_pairs(rows[starts], ngram_ids[starts]), len(repeated_hashes)
        )
        return starts[evidence[ngram_ids[starts]] > math.log(self._n_words) + 4]

    def _evidence(
        self, rows: np.ndarray, term_ids: np.ndarray, n_terms: int
    ) -> np.ndarray:
        """Return each term's toxicity log-likelihood ratio, or 0 if its lift is below `_MIN_LIFT`."""
        is_toxic = rows < self._n_toxic_rows
        prior = self._n_toxic_words / self._n_words
        n_toxic, n_clean = (
            np.bincount(term_ids[mask], minlength=n_terms)
            for mask in (is_toxic, ~is_toxic)
        )
        rate = np.clip(n_toxic / np.maximum(n_toxic + n_clean, 1), 1e-9, 1 - 1e-9)
        log_ratio = n_toxic * np.log(rate / prior) + n_clean * np.log(
            (1 - rate) / (1 - prior)
        )
        return log_ratio * (n_toxic / prior >= _MIN_LIFT * n_clean / (1 - prior))


def _distinct_pairs(rows: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    pairs = np.stack([term_ids, rows], axis=1, dtype="<i4").view("<i8").ravel()
    pairs.sort()
    is_new = np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]
    return pairs[is_new].view("<i4").reshape(-1, 2).T[::-1]


def _generate_obfuscations(
    toxic_counts: Counter, n_samples: int, vocabulary: pa.Array, seed: int
) -> set[str]:
    """Generate window variants with a doubled letter or inserted character, mimicking filter evasion.

    Variants where the edit produces a word in `vocabulary` may be harmless, so they are excluded.
    """
    rng = np.random.default_rng(seed)
    windows = list(toxic_counts)
    weights = np.sqrt(list(toxic_counts.values()))
    new_words_by_variant = {}
    for idx in rng.choice(len(windows), n_samples, p=weights / weights.sum()):
        window = windows[idx]
        pos = rng.integers(2, max(len(window) - 1, 3))
        inserted_char = rng.choice(
            [window[pos - 1], rng.choice([*string.ascii_lowercase]), " "]
        )
        variant = window[:pos] + inserted_char + window[pos:]
        new_words = set(variant.split()) - set(window.split())
        new_words_by_variant[variant] = {
            f" {word}".encode("utf-32-le") for word in new_words
        }
    all_new_words = pa.array(set().union(*new_words_by_variant.values()), pa.binary())
    known_words = set(
        all_new_words.filter(pc.is_in(all_new_words, vocabulary)).to_pylist()
    )
    return {
        variant
        for variant, new_words in new_words_by_variant.items()
        if new_words and new_words.isdisjoint(known_words)
    }
