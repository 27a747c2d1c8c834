"""N-best SentencePiece encoding and decoding of whole documents.

Pieces never cross word boundaries, so a document's best segmentation is the concatenation of its
words' best segmentations, and each distinct word is segmented once. The N best can differ from it
only in the N - 1 words with the smallest score margin over their second-best segmentation. The A*
search therefore runs on a lattice of just those words, regardless of document length.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citygauge.llm.batches import (
    WorkerLocal,
    WordCache,
    build_binary_array,
    sizes_to_offsets,
    flat,
    concat_binary_groups,
    slice_texts_by_bytes,
)
from citygauge.llm.piece_lattice import SCORE_UNIT, SPACE_MARK, Lattice, PieceVocabulary
from citygauge.llm.tokens import TOKEN_ID_DTYPE
from citygauge.llm.words import sanitize_text

# Cache entries prefix a word's best ids with two int64s: the score and its margin over second best.
_STANDING_BYTES = 16


class SentencePieceCodec:
    """Encodes and decodes text with a model file that is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, model_path: str | Path):
        model = spark.sparkContext.broadcast(Path(model_path).read_bytes())
        self._segmenter = WorkerLocal(spark, lambda: Segmenter(model.value))

    def encode(
        self,
        docs: DataFrame,
        n_best: int = 1,
        with_decoded: bool = False,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return ``(doc_id, rank, score, ids)`` for up to `n_best` segmentations of each text.

        Ranks start at 1, and the score is a natural log probability. Tie-breaking depends only on
        the text. A null or empty text has one segmentation with no ids. Texts are never truncated.
        Every row is encoded, including duplicates and rows with a null id. Other columns are
        ignored, and empty input returns no rows.

        `with_decoded` adds ``decoded``, the result of `decode`, without a second Python worker.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segmenter = self._segmenter.get()
            for batch in batches:
                for chunk in slice_texts_by_bytes(batch["text"]):
                    segmentations = segmenter.segment(batch["text"][chunk], n_best)
                    rows, ranks, scores, ids = zip(*segmentations)
                    columns = {
                        "doc_id": batch["doc_id"][chunk].take(pa.array(rows)),
                        "rank": pa.array(ranks, pa.int32()),
                        "score": pa.array(scores, pa.float64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                    if with_decoded:
                        columns["decoded"] = segmenter.decode(columns["ids"]).cast(
                            pa.string()
                        )
                    yield pa.record_batch(columns)

        texts = docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        schema = "doc_id long, rank int, score double, ids binary"
        return texts.mapInArrow(
            encode_batches, f"{schema}, decoded string" if with_decoded else schema
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed `ids` to the original text as normalised by the model.

        Nulls are preserved. Control ids, out-of-vocabulary ids and a truncated final id produce no
        text, and byte pieces that aren't valid UTF-8 decode to U+FFFD.
        """

        def decode_batch(values: pa.Array) -> pa.Array:
            segmenter = self._segmenter.get()
            filled = values.fill_null(b"")
            decoded = [
                segmenter.decode(filled[chunk])
                for chunk in slice_texts_by_bytes(filled)
            ]
            return pc.if_else(values.is_valid(), pa.concat_arrays(decoded), None)

        return F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")(ids).cast("string")
        )


class Segmenter:
    """A worker-local SentencePiece model with a cache of word segmentations."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._pieces = PieceVocabulary(self._model)
        self._piece_texts = pa.array([*self._pieces.texts, b""], pa.large_binary())
        self._adds_space = self._model.normalize("a").startswith(SPACE_MARK)
        self._memo = WordCache(self._solve, pa.binary())

    def segment(
        self, texts: pa.Array, n_best: int
    ) -> Iterator[tuple[int, int, float, bytes]]:
        """Yield ``(row, rank, score, ids)`` for up to `n_best` segmentations of each text."""
        words, text_offsets = self._words(texts)
        entries, entry_indices = self._memo.lookup(words)
        headers = flat(pc.binary_slice(entries, 0, _STANDING_BYTES))[1].view(np.int64)
        cum_scores = sizes_to_offsets(headers[0::2][entry_indices])
        margins = headers[1::2][entry_indices]
        id_offsets, ids = flat(
            pc.binary_replace_slice(entries, 0, _STANDING_BYTES, b"").take(
                entry_indices
            )
        )

        spans = list(pairwise(text_offsets.tolist()))
        ambiguous_words = [
            first + _smallest_indices(margins[first:stop], n_best - 1)
            for first, stop in spans
        ]
        lattice = Lattice(
            self._pieces, words.take(np.concatenate(ambiguous_words)).to_pylist()
        )
        search_ranges = pairwise(
            sizes_to_offsets([len(indices) for indices in ambiguous_words]).tolist()
        )
        for row, ((first, stop), indices, search_range) in enumerate(
            zip(spans, ambiguous_words, search_ranges)
        ):
            fixed_ranges = zip([first, *(indices + 1)], [*indices, stop])
            parts = [b""] * (2 * len(indices) + 1)
            parts[0::2] = [
                ids[id_offsets[start] : id_offsets[end]] for start, end in fixed_ranges
            ]
            for rank, (loss, ids_per_word) in enumerate(
                lattice.paths(*search_range, n_best), 1
            ):
                parts[1::2] = [
                    struct.pack(f"<{len(piece_ids)}I", *piece_ids)
                    for piece_ids in ids_per_word
                ]
                yield row, rank, (
                    cum_scores[stop] - cum_scores[first] - loss
                ) * SCORE_UNIT, b"".join(parts)

    def decode(self, values: pa.Array) -> pa.Array:
        """Decode each value's packed ids to bytes."""
        offsets, data = flat(values)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            aligned = [
                value[: len(value) - len(value) % TOKEN_ID_DTYPE.itemsize]
                for value in values.to_pylist()
            ]
            offsets, data = flat(pa.array(aligned, pa.binary()))
        pieces = self._piece_texts.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._piece_texts) - 1)
        )
        texts = concat_binary_groups(pieces, offsets // TOKEN_ID_DTYPE.itemsize)
        if not self._adds_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise the texts and split them into words before each run of spaces."""
        normalized = map(self._model.normalize, texts.to_pylist())
        text_offsets, data = flat(
            pa.array([text.replace(SPACE_MARK, " ") for text in normalized])
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return build_binary_array(word_offsets, data), np.searchsorted(
            word_offsets, text_offsets
        )

    def _solve(self, words: pa.Array) -> pa.Array:
        lattice = Lattice(self._pieces, words.to_numpy(zero_copy_only=False))
        ids, offsets, scores, margins = lattice.best_paths()
        header_values = np.column_stack([scores, margins]).ravel()
        headers = build_binary_array(
            np.arange(0, len(header_values) + 1, 2), header_values
        )
        return pc.binary_join_element_wise(
            headers, build_binary_array(offsets, ids), b""
        )


def _smallest_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the `n` smallest values, breaking ties by lowest index."""
    if not 0 < n < len(values):
        return np.arange(min(n, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, n - 1)[n - 1])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:n]])
