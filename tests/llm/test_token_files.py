"""Token ids match the reference tokenizer and round-trip losslessly through blocks and files."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from citygauge.llm.batches import WordCache, sizes_to_offsets
from citygauge.llm.frames import decode_blocks, encode_blocks
from citygauge.llm.queries import BYTE_BPE
from citygauge.llm.token_files import read_token_files, write_token_files
from citygauge.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    strings,
    unpack_token_ids,
)

FRAGMENTS = [*" \n\t.,'aZé1€  　\u0085\x1f", "'s", "the", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, resolve_tokenizer_path(BYTE_BPE), end_id=2)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    ids, offsets = encoder(strings(texts))
    actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [[*plain_ids(text), 2] for text in texts]


def test_other_tokenizer_types_encode_whole_texts(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Two  WORDS, and more."
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert TextEncoder(spark, path, end_id=7)(strings([text]))[0].tolist() == [
        *expected,
        7,
    ]


def test_word_cache_respects_capacity_and_skips_long_words():
    cache_misses, long_word = [], "z" * 99

    def compute_lengths(words):
        cache_misses.append(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, pa.int32(), capacity=2)
    for words in [long_word, "a", "bb", "a", "ccc"], ["bb", "ccc", long_word, "a"]:
        results, indices = cache.lookup(strings(words))
        assert results.take(indices).to_pylist() == [len(word) for word in words]
    assert cache_misses[1] == ["ccc", long_word]


@settings(deadline=None)
@given(st.integers(1, 700), st.integers(0, 32), st.floats(1, 100), st.integers(0, 99))
def test_blocks_round_trip(size, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 1 << bits, size) + rng.integers(
        0, (1 << 32) - (1 << bits) + 1
    )
    outliers = rng.random(size) < seed / 400
    values = np.where(outliers, rng.integers(values, 1 << 32), values).astype(np.uint32)
    data, sizes = encode_blocks(values, percentile)
    assert (decode_blocks(data, sizes_to_offsets(sizes)[:-1])[:size] == values).all()


def test_block_layout():
    values = np.array([1000, 1003] * 64, np.uint32)
    values[5] = 1000 + (300 << 2) + 3
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    exception = bytes([5]) + (300).to_bytes(2, "little")
    assert (
        encode_blocks(values, 90)[0].tobytes()
        == header + bytes([0b11001100] * 32) + exception
    )


def test_files_round_trip_in_doc_id_order(spark, encoder, plain_ids, tmp_path):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 300)) for _ in range(60)),
    ]
    texts += [generate_text(rng, 200_000), generate_text(rng, 200_000)]
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts))
    rows.append(rows[20])
    docs_df = create_df(spark, [*rows, (None, "no id")])
    output_dir = tmp_path / "côté 1"
    write_token_files(docs_df, str(output_dir), encoder, file_tokens=1000)

    rows.sort(key=lambda row: row[0])
    ids = [[*plain_ids(text), 2] for _, text in rows]
    expected = list(
        zip([row[0] for row in rows], accumulate(map(len, ids), initial=0), ids)
    )

    def read_docs(*token_range):
        records = read_token_files(spark, f"file:{output_dir}", *token_range).collect()
        return sorted(
            (doc_id, start, unpack_token_ids(packed))
            for doc_id, start, packed in records
        )

    assert read_docs() == expected
    assert read_docs(expected[30][1] - 1, expected[33][1]) == expected[30:33]
    files = list(output_dir.glob("*.pfor"))
    assert len(files) > 1
    assert sum(file.stat().st_size for file in files) < 2.2 * sum(map(len, ids))

    files[0].write_bytes(files[0].read_bytes()[:-3])
    with pytest.raises(PythonException, match="cut short"):
        read_docs()


def test_empty_table(spark, encoder, tmp_path):
    write_token_files(create_df(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
