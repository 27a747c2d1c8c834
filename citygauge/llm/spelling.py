"""Group spelling variants: words at edit distance 1 from a much more frequent preferred form.

Each word's edits are probed against broadcast Bloom filters of the vocabulary, one per word length.
Only the few that pass are shuffled, to an exact join with the vocabulary that removes the false
positives. Filters whose total size exceeds the broadcast limit are sent in multiple passes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.llm.batches import (
    slice_by_size,
    sum_partial_counts,
    count_values,
    slice_texts_by_bytes,
)
from citygauge.llm.edit_filter import (
    BLOCK_BITS,
    SHARD_LENGTHS,
    ShardedBloomFilter,
    Shards,
    CodePointBuffer,
    compute_bit_masks,
    get_shard_ids,
)
from citygauge.llm.skew import salted_join
from citygauge.llm.words import Runs, sanitize_text
from citygauge.session import materialize, spread

# Lead byte of the two-byte UTF-8 encodings of U+00C0 to U+00FF, and of no other code points.
_LATIN_UTF8_LEAD_BYTE = 0xC3
_WORD_BYTES_PER_BATCH = 1 << 17
_SPELLING_BATCH_SIZE = 1 << 20


def is_latin_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the lowercased UTF-8 bytes that encode a-z or U+00C0 to U+00FF."""
    is_lead = data == _LATIN_UTF8_LEAD_BYTE
    return (data - np.uint8(ord("a")) < 26) | is_lead | np.roll(is_lead, 1)


def count_words(
    docs: DataFrame, min_length: int = 5, text_col: str = "text"
) -> DataFrame:
    """Return ``(word, n)`` counts for runs of at least `min_length` Latin letters.

    Letters are A-Z (lowercased before counting), a-z and U+00C0 to U+00FF. Texts and words are
    never truncated, and duplicate rows are counted again. Null and empty texts have no words.
    Other columns are ignored.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"]):
                runs = Runs.of(batch["text"][chunk], is_latin_letter)
                word_counts = (
                    runs.only(runs.ends - runs.starts >= min_length)
                    .strings()
                    .value_counts()
                )
                yield pa.table(word_counts.flatten(), names=["word", "n"])

    texts = docs.select(sanitize_text(text_col).alias("text"))
    partial_counts = texts.mapInArrow(
        lambda batches: sum_partial_counts(count_batches(batches), ["word"]),
        "word string, n long",
    )
    return (
        partial_counts.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def find_spelling_variants(
    counts: DataFrame,
    min_count: int = 3,
    min_ratio: int = 2,
    bits_per_letter: float = 2.0,
    max_filter_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for words seen at least `min_count` times.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    A word's ``form`` is its most frequent neighbour if that occurs at least `min_ratio` times as
    often, and null otherwise. Ties are broken by code-point order. The ``root`` is the last word in
    the chain of forms and identifies the group. Bloom filter sizes never affect the result.

    `counts` has the columns ``word`` and ``n``; others are ignored. Counts of duplicate words are
    summed. Rows with a null or empty word are dropped, and empty input returns no rows.
    """
    if min_count < 1 or min_ratio <= 1:
        raise ValueError("min_count must be at least 1, and min_ratio above 1")
    sanitized = counts.select(
        sanitize_text("word").alias("word"), F.col("n").cast("long")
    )
    totals = sanitized.where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(totals.where(F.col("n") >= min_count))

    symmetric_pairs_expr = """inline(array(
        struct(word, n, near, near_n),
        struct(near AS word, near_n AS n, word AS near, n AS near_n)))"""
    pairs = find_near_pairs(words, bits_per_letter, max_filter_bytes).selectExpr(
        symmetric_pairs_expr
    )
    candidate_form = F.struct((-F.col("near_n")).alias("rarity"), "near")
    word_forms = materialize(
        pairs.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            F.count("near").alias("n_near"),
            F.min(
                F.when(F.col("near_n") >= min_ratio * F.col("n"), candidate_form)
            ).alias("best"),
        )
        .selectExpr(
            "word", "best.near AS form", "n", "n_near", "-best.rarity AS form_n"
        )
    )
    # A word can only be the form of its neighbours, so this join has no hot keys.
    variants = word_forms.where("form IS NOT NULL").join(
        _resolve_form_roots(word_forms), "form", "left"
    )
    return variants.unionByName(
        word_forms.where("form IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def find_near_pairs(
    words: DataFrame, bits_per_letter: float = 2.0, max_filter_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``(word, n, near, near_n)`` once per pair of distinct `words` at edit distance 1."""
    vocabulary = words.selectExpr("word AS near", "n AS near_n")
    return generate_candidate_edits(words, bits_per_letter, max_filter_bytes).join(
        vocabulary.hint("merge"), "near"
    )


def generate_candidate_edits(
    words: DataFrame, bits_per_letter: float, max_filter_bytes: int
) -> DataFrame:
    """Return ``(word, n, near)`` for the edits of `words` that pass the Bloom filters."""
    if bits_per_letter <= 0:
        raise ValueError("bits_per_letter must be positive")
    words = spread(words.select("word", "n"), "word")
    alphabet, letters_per_shard = _collect_alphabet_stats(words)
    shards = Shards.sized(letters_per_shard, bits_per_letter)
    n_blocks = int(shards.bounds[-1])
    blocks_per_pass = max(8 * max_filter_bytes // BLOCK_BITS, 1)

    pass_results = [words.selectExpr("*", "word AS near").limit(0)]
    for first_block in range(0, n_blocks, blocks_per_pass):
        stop_block = min(first_block + blocks_per_pass, n_blocks)
        min_length, max_length = shards.lengths_in(first_block, stop_block)
        words_in_range = words.where(
            F.length("word").between(min_length, max_length + 1)
        )
        blocks = words.sparkSession.sparkContext.broadcast(
            _build_filter_blocks(words_in_range, shards, first_block, stop_block)
        )
        pass_results.append(
            _probe(words_in_range, alphabet, shards, first_block, blocks)
        )
        if stop_block < n_blocks:
            pass_results[-1] = materialize(pass_results[-1])
            blocks.destroy()
    return reduce(DataFrame.union, pass_results)


def _collect_alphabet_stats(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' code points by descending frequency, and the letter count per shard."""

    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, buffer in _iter_code_point_buffers(batches):
            for is_code, keys in (True, buffer.codes), (
                False,
                get_shard_ids(buffer.lengths)[buffer.word_at],
            ):
                key, n = count_values(keys.astype(np.int32))
                yield pa.record_batch(
                    {"is_code": np.full(len(n), is_code), "key": key, "n": n}
                )

    partial_counts = words.mapInArrow(count_letters, "is_code boolean, key int, n long")
    # Safe to collect: at most one row per shard and one per Unicode code point.
    totals = (
        partial_counts.groupBy("is_code", "key").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = totals.sort_by([("n", "descending"), ("key", "ascending")])
    is_code, key, n = (column.to_numpy() for column in totals.columns)
    letters_per_shard = np.zeros(len(SHARD_LENGTHS), np.int64)
    letters_per_shard[key[~is_code]] = n[~is_code]
    return key[is_code], letters_per_shard


def _build_filter_blocks(
    words: DataFrame, shards: Shards, first_block: int, stop_block: int
) -> np.ndarray:
    def compute_block_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, buffer in _iter_code_point_buffers(batches):
            block = shards.block_of(buffer.lengths, buffer.hashes)
            bits = compute_bit_masks(buffer.hashes)
            yield pa.record_batch({"block": block, "bits": bits.view(np.int64)})

    masks = words.mapInArrow(compute_block_masks, "block long, bits long")
    masks = masks.where(F.col("block").between(first_block, stop_block - 1))
    merged_masks = masks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(stop_block - first_block, np.int64)
    blocks[merged_masks["block"].to_numpy() - first_block] = merged_masks[
        "bits"
    ].to_numpy()
    return blocks.view(np.uint64)


def _probe(
    words: DataFrame,
    alphabet: np.ndarray,
    shards: Shards,
    first_block: int,
    blocks: Broadcast,
) -> DataFrame:
    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter = ShardedBloomFilter(shards, first_block, blocks.value)
        for batch, buffer in _iter_code_point_buffers(batches):
            for candidates in map(bloom_filter.passing, buffer.edits(alphabet)):
                for chunk in slice_by_size(candidates.length + 1, _SPELLING_BATCH_SIZE):
                    edits = candidates.only(chunk)
                    source_rows = batch.take(buffer.word_at[edits.place])
                    yield source_rows.append_column("near", buffer.spelled(edits))

    return words.mapInArrow(probe_batches, "word string, n long, near string")


def _iter_code_point_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, CodePointBuffer]]:
    for batch in batches:
        for chunk in slice_texts_by_bytes(batch["word"], _WORD_BYTES_PER_BATCH):
            yield batch[chunk], CodePointBuffer(batch["word"][chunk])


def _resolve_form_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve ``(form, root)`` by pointer jumping for forms that have a form of their own.

    Counts grow geometrically along a chain of forms, so chains are short and each pass halves them.
    """
    edges = word_forms.where("form IS NOT NULL")
    pointers = edges.selectExpr("word AS form", "form AS root", "true AS moved")
    pointers = materialize(
        pointers.join(edges.select("form").distinct(), "form", "left_semi")
    )
    while not pointers.where("moved").isEmpty():
        next_hops = pointers.selectExpr("form AS root", "root AS further")
        updated = salted_join(
            pointers.where("moved"), next_hops, ["root"], "left"
        ).selectExpr(
            "form", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        pointers = materialize(updated.union(pointers.where("NOT moved")))
    return pointers.drop("moved")
