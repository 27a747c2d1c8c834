"""Packing of documents into training sequences by vector best-fit decreasing.

A sequence has three capacities: tokens, documents and attention cost (the sum of its squared piece
lengths). Pieces are placed in descending order of length, each into the best-fitting open sequence
that satisfies all three constraints (Panigrahy et al., "Heuristics for vector bin packing", 2011).
Pieces are hash-partitioned into groups that are packed in parallel. Each group has the same length
distribution as the corpus, so the overhead is about one partially filled sequence per group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    concat_ranges,
    slice_texts_by_bytes,
)
from citygauge.llm.skew import unique_column_name
from citygauge.llm.tokens import TextEncoder
from citygauge.llm.words import sanitize_text


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the best-fit heuristic used to place pieces.

    `max_attention` defaults to the cost of one full-length piece. The ``norm`` rule picks the
    sequence that minimizes the weighted squared norm of the residual capacities after placement.
    The ``dot`` rule minimizes the weighted dot product of the piece's demands and those residuals.
    Both normalize each capacity to 1. The default `weights` prioritize tokens, to keep the number
    of sequences low.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    rule: Literal["norm", "dot"] = "dot"
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if self.rule not in ("norm", "dot") or min(self.capacities) < 1:
            raise ValueError(
                "the rule must be 'norm' or 'dot', and capacities at least 1"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        """The per-sequence limits on tokens, documents and attention cost."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.max_tokens, math.isqrt(self.capacities[2]))


def split_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    max_length: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize texts into ``(doc_id, piece, start, length, ids)`` pieces of up to `max_length`.

    Only texts longer than `max_length` tokens are split. The first piece then holds the remainder,
    and all later pieces are full. A null or empty text encodes to just the EOS token. Every row is
    processed, including duplicates and rows with a null id. Other columns are ignored.
    """

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"]):
                ids, offsets = encoder(batch["text"][chunk])
                n_full, remainder = np.divmod(np.diff(offsets) - 1, max_length)
                doc_idx = np.repeat(np.arange(len(n_full)), n_full + 1)
                piece_idx = concat_ranges(0, n_full + 1)
                stop = remainder[doc_idx] + 1 + piece_idx * max_length
                length = np.minimum(stop, max_length)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": stop - length,
                        "length": length,
                        "ids": build_binary_array(sizes_to_offsets(length), ids),
                    }
                )

    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    return texts_df.mapInArrow(
        split_documents, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    config: PackingConfig = PackingConfig(),
    group_documents: int = 8192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    `pieces` must have ``doc_id``, ``piece`` and ``length`` columns. Other columns are passed
    through, except that existing ``sequence_id`` and ``offset`` columns are replaced. `n_documents`
    may be an estimate: it only sets the number of groups, and avoids encoding the texts twice.
    Pieces of equal length are placed in id order, and duplicate rows are all placed. A piece whose
    length is null, negative or too large for an empty sequence gets nulls. An empty input returns
    no rows.
    """
    n_groups = max(math.ceil(n_documents / group_documents), 1)
    pieces = pieces.drop("sequence_id", "offset")
    group_col = unique_column_name("group", pieces)
    placement_col = unique_column_name("place", pieces)
    max_length = config.longest_piece

    def place_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_group, sequences = None, None
        for groups, lengths in batches:
            placements = []
            for group, length in zip(groups.to_pylist(), lengths.to_pylist()):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(config)
                if length is not None and 0 <= length <= max_length:
                    sequence_idx, offset = sequences.place(length)
                    placements.append((sequence_idx * n_groups + group, offset))
                else:
                    placements.append((None, None))
            yield pa.array(
                placements, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
            )

    # Placement depends on the preceding rows, so Catalyst must not push filters below the UDF.
    placement_udf = F.arrow_udf(
        place_pieces, "sequence_id long, offset long"
    ).asNondeterministic()
    return (
        pieces.withColumn(
            group_col, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups))
        )
        .repartition(group_col)
        .sortWithinPartitions(group_col, F.desc("length"), "doc_id", "piece")
        .withColumn(placement_col, placement_udf(group_col, "length"))
        .select("*", f"{placement_col}.*")
        .drop(group_col, placement_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets)`` training sequences."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class OpenSequences:
    """Tracks the residual capacities of a group's sequences that are not yet full."""

    def __init__(self, config: PackingConfig):
        self._by_norm = config.rule == "norm"
        self._capacities = np.array(config.capacities)
        self._weights = np.array(config.weights) / self._capacities.astype(float) ** 2
        self._residuals = np.empty((3, 64), np.int64)
        self._numbers = []
        self._n_opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fitting sequence and return its sequence index and offset."""
        demand = np.array([length, 1, length * length])
        free_tokens, _, free_attention = self._residuals[:, : len(self._numbers)]
        feasible_slots = np.flatnonzero(
            (free_tokens >= demand[0]) & (free_attention >= demand[2])
        )
        if len(feasible_slots):
            remaining = self._residuals.take(feasible_slots, axis=1) - demand[
                :, None
            ].astype(float)
            costs = (
                self._weights @ remaining**2
                if self._by_norm
                else (self._weights * demand) @ remaining
            )
            slot = feasible_slots[costs.argmin()]
        else:
            slot = self._open()
        placement = self._numbers[slot], int(
            self._capacities[0] - self._residuals[0, slot]
        )
        self._residuals[:, slot] -= demand
        if self._residuals[0, slot] == 0 or self._residuals[1, slot] == 0:
            self._close(slot)
        return placement

    def _open(self) -> int:
        slot = len(self._numbers)
        if slot == self._residuals.shape[1]:
            self._residuals = np.tile(self._residuals, 2)
        self._residuals[:, slot] = self._capacities
        self._numbers.append(self._n_opened)
        self._n_opened += 1
        return slot

    def _close(self, slot: int) -> None:
        self._residuals[:, slot] = self._residuals[:, len(self._numbers) - 1]
        self._numbers[slot] = self._numbers[-1]
        self._numbers.pop()
