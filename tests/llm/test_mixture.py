"""Test mixture-controlled packing against a sequential deficit round-robin reference."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citygauge.llm import mixture
from citygauge.llm.mixture import (
    CREDITS_PER_TOKEN,
    MixtureConfig,
    Rotation,
    pack_mixture,
)
from citygauge.llm.packing import assemble_sequences
from citygauge.llm.queries import WORD_BPE
from citygauge.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    collect_rows,
    strings,
    unpack_token_ids,
)

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, resolve_tokenizer_path(WORD_BPE), end_id=2)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    sources = rng.choices(["web", "books", "code", None], [12, 4, 3, 1], k=400)
    return [
        (n, generate_text(rng, rng.choice([3, 40, 300])), source)
        for n, source in enumerate(sources)
    ]


def deficit_round_robin(sizes, quanta, max_packet_size):
    """Return the token stream as (queue, index in queue) pairs, using per-queue deficit counters."""
    stream = []
    sent = [0] * len(sizes)
    deficits = [0] * len(sizes)
    while sent != list(sizes):
        for queue, size in enumerate(sizes):
            deficits[queue] += quanta[queue]
            while (
                0
                < (packet_size := min(max_packet_size, size - sent[queue]))
                * CREDITS_PER_TOKEN
            ):
                if packet_size * CREDITS_PER_TOKEN > deficits[queue]:
                    break
                stream += [(queue, sent[queue] + i) for i in range(packet_size)]
                sent[queue] += packet_size
                deficits[queue] -= packet_size * CREDITS_PER_TOKEN
    return stream


def get_token_sources_by_sequence(pieces):
    """Return the source of each token per sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert piece["offset"] == len(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]] += [piece["source"]] * piece["length"]
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.floats(0.02, 1)), min_size=1, max_size=6
    ),
    st.integers(1, 20),
    st.integers(4, 64),
)
def test_any_token_range_matches_sequential_round_robin(queues, grain, window):
    sizes, weights = map(list, zip(*queues))
    rotation = Rotation.of(
        sizes, weights, MixtureConfig(sequence_length=window, grain=grain)
    )
    expected = deficit_round_robin(sizes, rotation.quanta.tolist(), grain)
    stream = [None] * len(expected)
    for queue, size in enumerate(sizes):
        for start, stop in pairwise(sorted({0, size // 3, size // 2, size})):
            _, offsets, lengths = rotation.turns(
                *np.array([[queue], [start], [stop - start]])
            )
            positions = [
                position
                for offset, n in zip(offsets, lengths)
                for position in range(offset, offset + n)
            ]
            for i, position in enumerate(positions, start):
                stream[position] = queue, i
    assert stream == expected


def test_credit_stays_exact_for_a_hundred_trillion_tokens():
    sizes = [7 * 10**13, 3 * 10**13 - 5, 5]
    rotation = Rotation.of(sizes, [0.5, 0.5, 1e-12], MixtureConfig())
    last_positions = [
        rotation.turns(*np.array([[q], [n - 1], [1]]))[1][0]
        for q, n in enumerate(sizes)
    ]
    assert (
        max(last_positions) == sum(sizes) - 1
        and abs(last_positions[1] - 2 * sizes[1]) < 4096
    )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark, encoder, word_ids):
    long_text = generate_text(random.Random(3), 30_000)
    rows = [
        (n, text, [None, "", "a"][n % 3])
        for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [(50, "twice the same", "a")] * 2 + [(None, "no id", "b")]
    packed_df = pack_mixture(
        create_df(spark, rows, SCHEMA), encoder, MixtureConfig(sequence_length=100)
    )
    pieces = collect_rows(packed_df)

    actual = Counter(
        (
            piece["doc_id"],
            piece["source"],
            piece["doc_tokens"],
            piece["start"] + i,
            token,
        )
        for piece in pieces
        for i, token in enumerate(unpack_token_ids(piece["ids"]))
    )
    encoded = [(doc_id, source, word_ids(text)) for doc_id, text, source in rows]
    assert actual == Counter(
        (doc_id, source, len(ids), *indexed_token)
        for doc_id, source, ids in encoded
        for indexed_token in enumerate(ids)
    )
    n_full, remainder = divmod(actual.total(), 100)
    lengths = [100] * n_full + [
        1 << bit for bit in range(6, -1, -1) if remainder >> bit & 1
    ]
    assert [
        len(sequence) for sequence in get_token_sources_by_sequence(pieces)
    ] == lengths
    assert [
        len(unpack_token_ids(row.ids))
        for row in sorted(assemble_sequences(packed_df).collect())
    ] == lengths


def test_stream_matches_sequential_reference_regardless_of_partitioning(
    spark, encoder, word_ids, corpus
):
    config = MixtureConfig(sequence_length=256, grain=8)
    pieces = collect_rows(
        pack_mixture(create_df(spark, corpus, SCHEMA), encoder, config)
    )
    queues = ["books", "code", "web", None]
    sizes = [
        sum(len(word_ids(text)) for _, text, source in corpus if source == q)
        for q in queues
    ]
    expected = deficit_round_robin(
        sizes, Rotation.of(sizes, sizes, config).quanta.tolist(), config.grain
    )
    assert sum(get_token_sources_by_sequence(pieces), []) == [
        queues[queue] for queue, _ in expected
    ]

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    repartitioned_pieces = collect_rows(
        pack_mixture(create_df(session, corpus[::-1], SCHEMA, 1), encoder, config)
    )
    assert sorted(map(repr, repartitioned_pieces)) == sorted(map(repr, pieces))


def test_every_window_matches_weights_until_a_source_is_exhausted(
    spark, encoder, corpus
):
    weights = {"web": 2, "books": 1, "absent": 9, None: 1}
    config = MixtureConfig(weights, sequence_length=128, window_sequences=2, grain=1)
    sequences = get_token_sources_by_sequence(
        collect_rows(pack_mixture(create_df(spark, corpus, SCHEMA), encoder, config))
    )
    stream = [
        source if source in weights else None
        for sequence in sequences
        for source in sequence
    ]
    last_positions = {source: position for position, source in enumerate(stream)}
    first_exhausted_at, second_exhausted_at, _ = sorted(last_positions.values())
    assert first_exhausted_at > 100 * 256
    for start in range(0, first_exhausted_at - 256, 256):
        assert Counter(stream[start : start + 256]) == {
            "web": 128,
            "books": 64,
            None: 64,
        }
    assert stream[first_exhausted_at:second_exhausted_at].count("web") == pytest.approx(
        (second_exhausted_at - first_exhausted_at) * 2 / 3, abs=128
    )


def test_sources_beyond_max_queues_share_the_last_queue(
    spark, encoder, word_ids, monkeypatch
):
    monkeypatch.setattr(mixture, "MAX_QUEUES", 2)
    rows = [(n, "one two three " * (n + 1), f"s{n % 9}") for n in range(45)]
    pieces = collect_rows(
        pack_mixture(
            create_df(spark, rows, SCHEMA), encoder, MixtureConfig(sequence_length=64)
        )
    )
    expected = Counter(source for _, text, source in rows for _ in word_ids(text))
    assert Counter(sum(get_token_sources_by_sequence(pieces), [])) == expected


def test_preserves_token_ids_wider_than_16_bits(spark, word_ids):
    wide_id_encoder = TextEncoder(
        spark, resolve_tokenizer_path(WORD_BPE), end_id=70_000
    )
    (piece,) = collect_rows(
        pack_mixture(create_df(spark, [(1, "a b c", "s")], SCHEMA), wide_id_encoder)
    )
    assert unpack_token_ids(piece["ids"]) == [*word_ids("a b c")[:-1], 70_000]


def test_empty_table_and_invalid_config(spark, encoder):
    assert pack_mixture(create_df(spark, [], SCHEMA), encoder).isEmpty()
    for invalid_kwargs in (
        {"weights": {"a": 0}},
        {"grain": 0},
        {"weights": {"a": float("nan")}},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**invalid_kwargs)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([*"aZİΣ's.,1 \n\t\xa0́ é北", "<|endoftext|>"])))
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, word_ids, parts):
    texts = [*EDGE_CASE_TEXTS, *map("".join, parts)]
    ids, offsets = encoder(strings(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(word_ids, texts)
    )
