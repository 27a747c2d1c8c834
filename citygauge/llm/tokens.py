"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Throughout this subpackage, a sequence of token ids is packed into a single binary value of
little-endian unsigned 32-bit integers, so Spark can move it without per-element processing.
"""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from citygauge.llm.batches import (
    WorkerLocal,
    WordCache,
    build_binary_array,
    sizes_to_offsets,
    flat,
    concat_binary_groups,
    slice_texts_by_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 64

# Pre-tokenizer and normalizer config for lowercase BPE with end-of-word suffixes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_PER_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name)


class TextEncoder:
    """Encodes Arrow arrays of texts as token ids on executors, appending `end_id` to each text.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. No
    special tokens are added.
    """

    def __init__(self, spark: SparkSession, path: str | Path, end_id: int):
        json_broadcast = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._encode = WorkerLocal(spark, lambda: _load_encoder(json_broadcast.value))
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. `texts` must not contain nulls."""
        encode = self._encode.get()
        encoded_chunks = [
            encode(texts[row_slice]) for row_slice in slice_texts_by_bytes(texts)
        ]
        offsets, data = flat(
            pa.chunked_array(encoded_chunks, pa.binary()).combine_chunks()
        )
        offsets //= TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))


def _load_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    config = json.loads(tokenizer_json)
    if _is_plain_byte_level_bpe(config):
        encode_words = _make_byte_level_encoder(tokenizer)
    elif _is_word_split_bpe(config):
        encode_words = partial(_encode_with_word_ids, tokenizer)
    else:
        return lambda texts: pa.array(encode_texts(texts.to_pylist()), pa.binary())

    word_cache = WordCache(encode_words, pa.binary())

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words, text_offsets = _split_into_words(texts)
        encoded_words, indices = word_cache.lookup(words)
        return concat_binary_groups(encoded_words.take(indices), text_offsets)

    return encode_by_word


def _batch_words(words: pa.Array) -> list[list[str]]:
    word_list = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    return [
        word_list[i : i + _WORDS_PER_CALL]
        for i in range(0, len(word_list), _WORDS_PER_CALL)
    ]


def _make_byte_level_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    # A byte-level token has one character per input byte, so its length is its size in bytes.
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_words(words: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            _batch_words(words), is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.concatenate(
            [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        )
        word_offsets = np.searchsorted(
            sizes_to_offsets(token_byte_lengths[token_ids]), flat(words)[0]
        )
        return build_binary_array(word_offsets, token_ids)

    return encode_words


def _encode_with_word_ids(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word, using the encoding's ``word_ids`` to group tokens by word."""
    token_ids, token_counts = [], []
    for batch in _batch_words(words):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        token_ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        token_counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return build_binary_array(
        sizes_to_offsets(np.concatenate(token_counts)), np.concatenate(token_ids)
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens never cross a `_split_into_words` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and _has_plain_added_tokens(config)
    )


def _is_word_split_bpe(config: dict) -> bool:
    """Check for BPE within `_WORD_PATTERN` matches, which never cross a `_split_into_words` boundary."""
    normalizers = (config["normalizer"] or {}).get(
        "normalizers", [config["normalizer"]]
    )
    first_step, *remaining_steps = (config["pre_tokenizer"] or {}).get(
        "pretokenizers"
    ) or [None]
    return (
        all(step is None or step in _PER_WORD_NORMALIZERS for step in normalizers)
        and first_step == _WORD_SPLIT
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and _has_plain_added_tokens(config)
    )


def _has_plain_added_tokens(config: dict) -> bool:
    return all(
        re.fullmatch(r"[\w<>|/]+", token["content"], re.ASCII)
        and not any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
        for token in config["added_tokens"]
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offsets into them.

    Splits before a space or line feed that follows a visible character, and before a full stop or
    comma that follows a letter. Omitting a split is always safe, so ambiguous positions are skipped.
    """
    text_offsets, data = flat(texts)
    prev_byte = data[:-2]
    current_byte = data[1:-1]
    next_byte = data[2:]
    after_letter = (current_byte | 0x20) - np.uint8(ord("a")) < 26
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    maybe_space = (
        (prev_byte == 0xC2)
        | (prev_byte == 0x80)
        | (prev_byte == 0x81)
        | (prev_byte == 0x9A)
        | (prev_byte == 0xA0)
    )
    after_visible = (current_byte > 0x20) & ~((current_byte >= 0x80) & maybe_space)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[2:-1] |= after_letter & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return build_binary_array(word_offsets, data), np.searchsorted(
        word_offsets, text_offsets
    )
