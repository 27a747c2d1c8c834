"""Sequence packing that mixes sources in configured proportions within every token window.

Each source is a queue of tokens, and deficit round-robin (Shreedhar and Varghese, 1996) merges the
queues into one stream. In each round a queue is credited its share of a window. It sends as many
whole grains (fixed-size token blocks) as its credit covers, and carries the remainder, its deficit,
over to the next round. The stream is then split into sequences, so no padding is needed.

After r rounds a queue's deficit is r quanta minus the tokens sent, which depend only on r. A task
that knows its documents' queue offsets can therefore resume the schedule with exactly the deficits
that a single sequential pass would have at that point.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygauge.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    flat,
    concat_ranges,
    slice_texts_by_bytes,
)
from citygauge.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from citygauge.llm.words import sanitize_text
from citygauge.session import stored

# Maximum number of sources with a dedicated queue. All other sources share one extra queue.
MAX_QUEUES = 256

# Credit is stored in fixed point, so that sums stay exact beyond 10^14 tokens.
CREDITS_PER_TOKEN = 1 << 16

_STRETCH_TOKENS = 1 << 22
_PIECE_FIELDS = """doc_id long, source string, start long, length long, doc_tokens long,
    sequence_id long, offset long, ids binary"""


@dataclass(frozen=True)
class MixtureConfig:
    """Source proportions and sequence settings for mixture packing.

    `weights` are the sources' relative shares. The key None sets the weight shared by all unlisted
    sources, which defaults to the smallest weight. Without `weights`, shares match the corpus, so
    all queues are exhausted together. If a queue is exhausted early, its share goes to the others.

    The proportions hold in every window of `window_sequences` sequences. A longer window splits
    documents less often. A queue sends `grain` tokens at a time, so a source with a very small
    share accumulates credit over several windows instead of sending tiny fragments.
    """

    weights: Mapping[str | None, float] | None = None
    sequence_length: int = 4096
    window_sequences: int = 1
    grain: int = 16
    seed: int = 0

    def __post_init__(self):
        if min(self.sequence_length, self.window_sequences, self.grain) < 1:
            raise ValueError(
                "the sequence length, the window and the grain must be at least 1"
            )
        weights = list((self.weights or {}).values())
        if len(weights) > MAX_QUEUES or not all(
            0 < weight < math.inf for weight in weights
        ):
            raise ValueError(
                f"there may be up to {MAX_QUEUES} weights, all positive and finite"
            )


@dataclass(frozen=True)
class Rotation:
    """A deficit round-robin schedule: queues of `sizes` tokens get `quanta` credits per round."""

    sizes: np.ndarray
    quanta: np.ndarray
    grain: int

    @classmethod
    def of(
        cls, sizes: list[int], weights: list[float], config: MixtureConfig
    ) -> "Rotation":
        """Build a schedule in which the non-empty queues fill one window per round."""
        shares = np.array(weights, float) * (np.array(sizes) > 0)
        credits = config.sequence_length * config.window_sequences * CREDITS_PER_TOKEN
        quanta = np.ceil(credits * shares / (shares.sum() or 1)).astype(np.int64)
        return cls(np.array(sizes, np.int64), np.maximum(quanta, 1), config.grain)

    def sent(self, queue: int | np.ndarray, n_rounds: np.ndarray) -> np.ndarray:
        """Count the tokens a queue sends in its first `n_rounds` rounds: credit minus deficit."""
        size = self.sizes[queue]
        n_rounds = np.minimum(n_rounds, self.round_of(queue, size) + 1)
        credit = n_rounds * self.quanta[queue] // CREDITS_PER_TOKEN
        deficit = credit % self.grain
        return np.where(credit >= size, size, credit - deficit)

    def round_of(self, queue: int | np.ndarray, grain_end: np.ndarray) -> np.ndarray:
        """Return the first round (0-based) whose credit covers the grain ending at `grain_end`."""
        cost = np.minimum(grain_end, self.sizes[queue]) * CREDITS_PER_TOKEN
        return (cost - 1) // self.quanta[queue]

    def turns(
        self, queue: np.ndarray, first: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split spans of `size` tokens, starting at queue offset `first`, at round boundaries.

        Return the span index, stream offset and length of each resulting segment, in order.
        """
        n_grains = (first + size - 1) // self.grain - first // self.grain + 1
        span_idx = np.repeat(np.arange(len(first)), n_grains)
        queue_offset = concat_ranges(first // self.grain, n_grains) * self.grain
        rounds = self.round_of(queue[span_idx], queue_offset + self.grain)
        is_segment_start = (np.diff(span_idx, prepend=-1) != 0) | (
            np.diff(rounds, prepend=-1) != 0
        )
        span_idx = span_idx[is_segment_start]
        rounds = rounds[is_segment_start]
        segment_queue = queue[span_idx]
        queue_offset = np.maximum(queue_offset[is_segment_start], first[span_idx])

        # Queues earlier in the round-robin order have already sent in this round; later ones haven't.
        stream_offset = queue_offset.copy()
        for other_queue in np.flatnonzero(self.sizes):
            stream_offset += self.sent(
                other_queue, rounds + (other_queue < segment_queue)
            ) * (other_queue != segment_queue)
        split_points = sizes_to_offsets(size)[span_idx] + queue_offset - first[span_idx]
        return span_idx, stream_offset, np.diff(split_points, append=size.sum())


class SequenceLayout:
    """Splits a stream into full-length sequences and its remainder into decreasing powers of two."""

    def __init__(self, n_tokens: int, length: int):
        self._length = length
        self._n_full, remainder = divmod(n_tokens, length)
        powers = [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
        self._rest_bounds = n_tokens - remainder + sizes_to_offsets(powers)

    def holding(self, stream_offset: np.ndarray) -> np.ndarray:
        """Return the id of the sequence that contains each stream offset."""
        remainder_idx = np.searchsorted(self._rest_bounds[1:], stream_offset, "right")
        return np.minimum(stream_offset // self._length, self._n_full) + remainder_idx

    def start(self, number: np.ndarray) -> np.ndarray:
        """Return the stream offset at which each sequence starts."""
        remainder_start = self._rest_bounds[np.maximum(number - self._n_full, 0)]
        return np.where(number < self._n_full, number * self._length, remainder_start)


def pack_mixture(
    docs: DataFrame,
    encoder: TextEncoder,
    config: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack documents into sequences with the configured source proportions.

    Return ``(doc_id, source, start, length, doc_tokens, sequence_id, offset, ids)`` for each piece.
    Every token of every text is in exactly one piece, and `packing.assemble_sequences` concatenates
    the pieces into sequences. Sequences are numbered from 0 in stream order. All are full except
    the last few, whose lengths are decreasing powers of two. Documents in a queue are ordered by a
    hash of their id, their text and the seed, so input order and partitioning don't matter.

    A null or empty text encodes to just the EOS token, and a null source is treated as unlisted.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored,
    and an empty input returns no rows.
    """
    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.make_valid_utf8(F.col(source_col).cast("string")).alias("source"),
        sanitize_text(text_col).alias("text"),
    )
    sort_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    encoded_df = stored(
        _encode(texts_df.withColumn("lot", sort_hash), encoder), "token-queues"
    )

    dedicated_sources, sizes = _plan_source_queues(encoded_df, config)
    weights = sizes
    if config.weights:
        shared_weight = config.weights.get(None, min(config.weights.values()))
        weights = [
            *(config.weights[source] for source in dedicated_sources),
            shared_weight,
        ]
    schedule = Rotation.of(sizes, weights, config)
    layout = SequenceLayout(sum(sizes), config.sequence_length)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["ids"]):
                yield _pieces(batch[chunk], schedule, layout)

    return _assign_queue_offsets(encoded_df, dedicated_sources, sum(sizes)).mapInArrow(
        split_documents, _PIECE_FIELDS
    )


def _encode(texts_df: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Replace each text with ``n_tokens`` and ``ids``, storing ids as uint16 where they fit."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"]):
                ids, offsets = encoder(batch["text"][chunk])
                ids = ids.astype("<u2") if ids.max() < 1 << 16 else ids
                rows = batch[chunk].drop_columns("text")
                rows = rows.append_column("n_tokens", pa.array(np.diff(offsets)))
                yield rows.append_column("ids", build_binary_array(offsets, ids))

    schema = "doc_id long, source string, lot long, n_tokens long, ids binary"
    return texts_df.mapInArrow(encode_batches, schema)


def _plan_source_queues(
    encoded_df: DataFrame, config: MixtureConfig
) -> tuple[list[str], list[int]]:
    """Return the sources with a dedicated queue, and token counts per queue (shared queue last)."""
    eligible_df = encoded_df.where("source IS NOT NULL")
    if config.weights:
        eligible_df = eligible_df.where(F.col("source").isin(list(config.weights)))
    totals_df = eligible_df.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    sizes = dict(sorted(totals_df.orderBy(F.desc("size"), "source").take(MAX_QUEUES)))
    n_tokens = encoded_df.agg(F.sum("n_tokens")).first()[0] or 0
    return list(sizes), [*sizes.values(), n_tokens - sum(sizes.values())]


def _assign_queue_offsets(
    encoded_df: DataFrame, dedicated_sources: list[str], n_tokens: int
) -> DataFrame:
    """Add each document's ``queue`` and its token offset in that queue, ``ahead``.

    Queues are split into buckets (``stretch``) by the leading bits of the sort hash (``lot``), so a
    source of any size is spread across all tasks. Only the bucket totals need a cumulative sum over
    a whole queue.
    """
    n_partitions = int(encoded_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bits = max(n_tokens // _STRETCH_TOKENS, 2 * n_partitions).bit_length()
    source_position = F.array_position(
        F.lit(dedicated_sources).cast("array<string>"), F.col("source")
    )
    bucketed_df = encoded_df.withColumns(
        {
            "queue": F.coalesce(
                F.nullifzero(source_position) - 1, F.lit(len(dedicated_sources))
            ),
            "stretch": F.shiftright("lot", 64 - n_bits),
        }
    )
    preceding_rows = Window.unboundedPreceding, -1
    queue_window = (
        Window.partitionBy("queue").orderBy("stretch").rowsBetween(*preceding_rows)
    )
    bucket_offsets_df = bucketed_df.groupBy("queue", "stretch").agg(
        F.sum(F.sum("n_tokens")).over(queue_window).alias("earlier")
    )
    bucket_window = Window.partitionBy("queue", "stretch").orderBy(
        "lot", "doc_id", "source"
    )
    return (
        bucketed_df.withColumn(
            "within", F.sum("n_tokens").over(bucket_window.rowsBetween(*preceding_rows))
        )
        .join(bucket_offsets_df.hint("merge"), ["queue", "stretch"])
        .withColumn("ahead", F.zeroifnull("earlier") + F.zeroifnull("within"))
        .select("doc_id", "source", "queue", "ahead", "n_tokens", "ids")
    )


def _pieces(
    docs: pa.RecordBatch, schedule: Rotation, layout: SequenceLayout
) -> pa.RecordBatch:
    queue, queue_offset, n_tokens = (
        docs[name].to_numpy() for name in ("queue", "ahead", "n_tokens")
    )
    doc_idx, stream_offset, size = schedule.turns(queue, queue_offset, n_tokens)

    first_sequence = layout.holding(stream_offset)
    n_spanned = layout.holding(stream_offset + size - 1) - first_sequence + 1
    segment_idx = np.repeat(np.arange(len(doc_idx)), n_spanned)
    sequence_id = concat_ranges(first_sequence, n_spanned)
    piece_start = np.maximum(stream_offset[segment_idx], layout.start(sequence_id))
    length = (
        np.minimum((stream_offset + size)[segment_idx], layout.start(sequence_id + 1))
        - piece_start
    )

    doc_idx = doc_idx[segment_idx]
    offsets = sizes_to_offsets(length)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": offsets[:-1] - sizes_to_offsets(n_tokens)[doc_idx],
            "length": length,
            "doc_tokens": n_tokens[doc_idx],
            "sequence_id": sequence_id,
            "offset": piece_start - layout.start(sequence_id),
            "ids": build_binary_array(
                offsets, _unpack_token_ids(docs["ids"], n_tokens)
            ),
        }
    )


def _unpack_token_ids(packed_ids: pa.Array, n_tokens: np.ndarray) -> np.ndarray:
    offsets, data = flat(packed_ids)
    widths = (np.diff(offsets) // n_tokens).tolist()
    buffers = np.split(data, offsets[1:-1])
    return np.concatenate(
        [buf.view(f"<u{width}") for buf, width in zip(buffers, widths)],
        dtype=TOKEN_ID_DTYPE,
    )
