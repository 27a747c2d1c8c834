"""Test spelling variant detection against a brute-force pairwise comparison of all words.

The misspelt words are synthetic test data.
"""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from citygauge.llm import statements
from citygauge.llm.spelling import (
    count_words,
    find_near_pairs,
    generate_candidate_edits,
    find_spelling_variants,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

SCHEMA = "word string, n long"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def is_within_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    if len(longer) > len(shorter) + 1:
        return False
    first_diff = next(
        (i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
    )
    return shorter[first_diff:] == longer[first_diff + 1 :]


def brute_force_spelling(counts):
    words = {word: n for word, n in counts.items() if n >= 3}
    rows = {}
    for word, n in words.items():
        neighbours = sorted(
            (-words[other], other) for other in words if is_within_one_edit(word, other)
        )
        form = neighbours[0][1] if neighbours and -neighbours[0][0] >= 2 * n else None
        rows[word] = dict(
            word=word, form=form, n=n, n_near=len(neighbours), form_n=words.get(form)
        )
    for row in rows.values():
        row["root"] = row["word"]
        while rows[row["root"]]["form"]:
            row["root"] = rows[row["root"]]["form"]
    return list(rows.values())


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(12)
    words = {"".join(rng.choices("aabé北🙂", k=rng.randint(1, 6))) for _ in range(900)}
    chain_counts = {"chain" + "x" * i: 3 << i for i in range(40)}
    long_word_counts = {
        "q" * 63: 4,
        "q" * 64: 9,
        "q" * 127: 3,
        "q" * 128: 6,
        "r" + "q" * 127: 6,
    }
    random_counts = {
        word: rng.choice([1, 3, 3, 4, 6, 12, 99]) for word in sorted(words)
    }
    return random_counts | chain_counts | long_word_counts


def test_variants_match_brute_force(spark, counts):
    expected = brute_force_spelling(counts)
    assert {row["root"] for row in expected if "chain" in row["word"]} == {
        "chain" + "x" * 39
    }
    assert_same_rows(
        find_spelling_variants(create_df(spark, counts.items(), SCHEMA)), expected
    )


def test_saturated_sharded_bloom_filters_preserve_results(spark, counts, as_if_skewed):
    subset = {
        word: n for word, n in counts.items() if len(word) < 10 or word[-1] == "q"
    }
    result_df = find_spelling_variants(
        create_df(spark, subset.items(), SCHEMA), 3, 2, 0.3, max_filter_bytes=56
    )
    assert_same_rows(result_df, brute_force_spelling(subset))


def test_most_out_of_vocabulary_edits_are_filtered_before_shuffle(spark):
    rng = random.Random(5)
    vocabulary = {
        "".join(rng.choices(string.ascii_lowercase, k=k % 25 + 5)) for k in range(5000)
    }
    words_df = create_df(spark, [(word, 3) for word in vocabulary], SCHEMA)
    n_edits = sum(13 * len(word) for word in vocabulary)
    assert 0 < generate_candidate_edits(words_df, 2.0, 1 << 20).count() < n_edits / 500


def test_million_character_word_is_compared_without_truncation(spark):
    word = "".join(random.Random(6).choices(string.ascii_lowercase, k=1_000_000))
    words = [(word, 9), (word[:500_000] + word[500_001:], 3), (word[:-1] + "é", 4)]
    pairs = (
        find_near_pairs(create_df(spark, words, SCHEMA)).select("n", "near_n").collect()
    )
    assert sorted(map(sorted, pairs)) == [[3, 9], [4, 9]]


def test_edge_case_word_counts_and_variants_match_references(spark):
    rng = random.Random(7)
    accented = "ÉCOLE École×2 éCOLE Straße naïveté Œuvre"
    texts = [*EDGE_CASE_TEXTS, accented, *[generate_text(rng, 3000, "cc")] * 2]
    tokenized = [
        re.findall("[a-zÀ-ÿ]{5,}", (text or "").translate(ASCII_LOWERCASE_TABLE))
        for text in texts
    ]
    expected_counts = Counter(word for words in tokenized for word in words)
    words_df = count_words(create_df(spark, enumerate(texts)))
    assert dict(words_df.collect()) == expected_counts

    with duckdb.connect() as conn:
        conn.register("word_counts", words_df.toArrow())
        expected_variants = pa.table(conn.sql(statements.SPELLING_VARIANTS)).to_pylist()
    assert any(row["form"] not in (None, row["root"]) for row in expected_variants)
    assert_same_rows(find_spelling_variants(words_df), expected_variants)


def test_handles_duplicates_nulls_empty_input_and_invalid_ratio(spark):
    rows = [
        ("teh", 2),
        ("teh", 1),
        ("te", 6),
        (None, 9),
        ("", 9),
        ("t", 3),
        ("tee", None),
    ]
    result_df = find_spelling_variants(create_df(spark, rows, SCHEMA))
    assert_same_rows(result_df, brute_force_spelling({"teh": 3, "te": 6, "t": 3}))
    assert find_spelling_variants(count_words(create_df(spark, []))).isEmpty()
    with pytest.raises(ValueError):
        find_spelling_variants(create_df(spark, rows, SCHEMA), min_ratio=1)
