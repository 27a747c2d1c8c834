"""Test the transducer against sorted lists and source divergence against an integer reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citygauge.llm.batches import sizes_to_offsets, flat
from citygauge.llm.divergence import (
    DivergenceConfig,
    to_parts_per_billion,
    compute_source_divergence,
)
from citygauge.llm.transducer import ABSENT, Transducer
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

SCHEMA = "text string, lang string, source string"
TERMS = st.lists(st.sampled_from(b"\x00?@ab\xbf\xc3\xff"), min_size=1, max_size=5).map(
    bytes
)


def brute_force_divergence(rows, min_documents):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for text, lang, source in ([field or "" for field in row] for row in rows):
        terms = re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower())
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_distribution(lang, source):
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        total = sum(counts[lang, source][term] + 2 for term in vocab)
        return {
            term: 1 + 10**9 * (counts[lang, source][term] + 2) // total
            for term in vocab
        }

    def compute_term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    p = {group: compute_distribution(*group) for group in counts}
    for lang, source in (group for group in p if group[1] is not None):
        source_dist, lang_dist = p[lang, source], p[lang, None]
        other_sources = [
            other
            for other_lang, other in p
            if other_lang == lang and other not in (None, source)
        ]
        pairs = {
            other.encode(): sum(
                compute_term_divergences(source_dist, p[lang, other]).values()
            )
            for other in other_sources
        }
        overrepresented = [
            term
            for term in source_dist
            if counts[lang, source][term] and source_dist[term] > lang_dist[term]
        ]
        terms = {
            term: value
            for term, value in compute_term_divergences(source_dist, lang_dist).items()
            if term in overrepresented
        }
        for part, values, limit in ("pair", pairs, None), ("term", terms, 10):
            for rank, item in enumerate(
                sorted(values, key=lambda i: (-values[i], i))[:limit], 1
            ):
                fields = dict(
                    part=part, item=item.decode(), value=values[item], rank=rank
                )
                yield dict(lang=lang, source=source, **fields)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    sources = ["web", "web", "web", "news", "é", "z", "", None]
    rows = [
        (generate_text(rng, rng.choice([5, 80]), lang), lang, rng.choice(sources))
        for lang in rng.choices(["aa", "bb", "cc"], k=300)
    ]
    tied_terms = " ".join(f"Tie{letter}" for letter in "ǅzyxwvutsréÉ🙂")
    rows += [(f"{tied_terms} {'long' * 30}", "aa", "ties")] * 4
    rows += [
        (text, lang, "odd") for text in EDGE_CASE_TEXTS * 3 for lang in (None, "", "aa")
    ]
    rows += [
        (None, "aa", "mute"),
        ("rare", "dd", "a"),
        ("", "dd", "b"),
        ("alone", "ee", "a"),
    ]
    return [*rows, (generate_text(rng, 200_000), "aa", "web")]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(TERMS, min_size=1).map(sorted), min_size=1, max_size=3),
    st.lists(TERMS),
)
def test_transducer_is_minimal_and_returns_lexicographic_ordinals(vocabs, extra_terms):
    terms = [term for vocab in vocabs for term in vocab]
    transducer = Transducer.build(
        pa.array(terms), sizes_to_offsets([len(vocab) for vocab in vocabs])[:-1]
    )

    query_terms = [*terms, *extra_terms, b"", b"a" * 70]
    offsets, data = flat(pa.array(query_terms))
    for vocab_index, vocab in enumerate(vocabs):
        ordinals = transducer.read(
            data, offsets[:-1], offsets[1:], np.full(len(query_terms), vocab_index)
        )
        assert ordinals.tolist() == [
            vocab.index(term) if term in vocab else ABSENT for term in query_terms
        ]

    # A minimal automaton has one state per distinct set of suffixes that can follow a prefix.
    suffix_sets = {
        frozenset(
            other[prefix_len:] for other in vocab if other.startswith(term[:prefix_len])
        )
        for vocab in vocabs
        for term in vocab
        for prefix_len in range(len(term) + 1)
    }
    assert len(transducer.is_final) == len(suffix_sets)


@given(st.integers(0, 10**15), st.integers(1, 10**15))
def test_probabilities_are_exact_for_large_counts(count, other_count):
    actual = to_parts_per_billion(np.array([count]), np.array([count + other_count]))
    assert actual.tolist() == [1 + 10**9 * count // (count + other_count)]


@pytest.mark.parametrize(
    "audit",
    [
        DivergenceConfig(),
        DivergenceConfig(min_documents=3),
        DivergenceConfig(
            min_documents=3, max_transducer_bytes=900, block_terms=50, band_sources=3
        ),
        DivergenceConfig(min_documents=3, max_transducer_bytes=0),
    ],
    ids=["defaults", "with long terms", "small tasks", "no room for a transducer"],
)
def test_divergence_matches_brute_force(spark, rows, audit):
    expected = list(brute_force_divergence(rows, audit.min_documents))
    assert {row["value"] for row in expected if row["lang"] == "dd"} == {0}
    assert_same_rows(
        compute_source_divergence(create_df(spark, rows, SCHEMA), audit), expected
    )


def test_empty_table(spark):
    assert compute_source_divergence(create_df(spark, [], SCHEMA)).isEmpty()
