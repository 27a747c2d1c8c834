"""Test that packing matches best-fit decreasing within the token, document and attention limits."""

import random
from collections import defaultdict

import pytest

from citygauge.llm.packing import (
    PackingConfig,
    OpenSequences,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from citygauge.llm.queries import BYTE_BPE
from citygauge.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, unpack_token_ids

PIECES_SCHEMA = "doc_id long, piece int, length long"


def get_lengths_by_sequence(rows):
    """Return the piece lengths in each sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_each_piece_is_placed_in_the_best_fitting_sequence(rule):
    rng = random.Random(7)
    config = PackingConfig(100, 4, 3000, rule, (1.0, 0.3, 0.7))
    sequences, bins = OpenSequences(config), []

    def compute_cost(lengths, length):
        demands = length, 1, length**2
        usage = sum(lengths), len(lengths), sum(n**2 for n in lengths)
        terms = [
            (weight, demand / capacity, (capacity - used - demand) / capacity)
            for weight, demand, used, capacity in zip(
                config.weights, demands, usage, config.capacities
            )
        ]
        if min(residual for *_, residual in terms) < 0:
            return None
        return sum(
            weight * residual * (residual if rule == "norm" else demand)
            for weight, demand, residual in terms
        )

    for length in sorted(
        (rng.randint(1, config.longest_piece) for _ in range(400)), reverse=True
    ):
        costs = [compute_cost(lengths, length) for lengths in bins]
        bin_index, offset = sequences.place(length)
        if feasible_costs := [cost for cost in costs if cost is not None]:
            assert costs[bin_index] == pytest.approx(min(feasible_costs))
        else:
            assert bin_index == len(bins)
            bins.append([])
        assert offset == sum(bins[bin_index])
        bins[bin_index].append(length)


def test_grouped_packing_is_near_optimal(spark):
    rng = random.Random(8)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(6000)]
    pieces_df = create_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    packed_df = pack_pieces(pieces_df, len(lengths), group_documents=1500)
    assert set(packed_df.where("doc_id % 7 = 0").collect()) < set(packed_df.collect())
    sequences = get_lengths_by_sequence(packed_df.collect())
    assert sorted(
        length for piece_lengths in sequences for length in piece_lengths
    ) == sorted(lengths)
    assert max(map(sum, sequences)) <= 2048
    assert len(sequences) <= 1.01 * sum(lengths) / 2048


def test_sequences_contain_every_token_of_every_document(spark, plain_ids):
    rng = random.Random(9)
    config = PackingConfig(max_tokens=64, max_documents=3, max_attention=2500)
    texts = [*EDGE_CASE_TEXTS, " a" * 49, " a" * 50, generate_text(rng, 5000)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoder = TextEncoder(spark, resolve_tokenizer_path(BYTE_BPE), end_id=0)
    packed_df = pack_pieces(
        split_into_pieces(create_df(spark, rows), encoder, config.longest_piece),
        len(rows),
        config,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in rows:
        ids = [*plain_ids(text), 0]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -50))):
            expected.append(
                (doc_id, piece, max(stop - 50, 0), ids[max(stop - 50, 0) : stop])
            )
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
        for row in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for piece_lengths in get_lengths_by_sequence(pieces):
        assert (
            sum(piece_lengths) <= 64
            and len(piece_lengths) <= 3
            and sum(n**2 for n in piece_lengths) <= 2500
        )


def test_preserves_unpackable_pieces_and_extra_columns(spark):
    pieces_df = create_df(
        spark, [(1, 0, 3000), (2, 0, None), (3, 0, -1), (None, None, 5)], PIECES_SCHEMA
    )
    actual = {
        row.doc_id: (row.offset, row.group)
        for row in pack_pieces(pieces_df, 4).collect()
    }
    assert actual == {**dict.fromkeys([1, 2, 3], (None, "extra")), None: (0, "extra")}
    assert pack_pieces(pieces_df.limit(0), 0).collect() == []
