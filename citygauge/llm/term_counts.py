"""Build a vocabulary per language and count term occurrences per source.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. The first pass finds
the terms that meet a minimum document frequency in their language and assigns ordinals in sorted
order. The second pass streams the text through a broadcast transducer of those terms, so it counts
and shuffles ordinals instead of strings. The transducer's size is capped. If the vocabulary does
not fit, it holds the terms with the highest document frequency, and the remaining terms get their
ordinals from a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.llm.batches import (
    WorkerLocal,
    release_memory,
    find_run_offsets,
    sum_partial_counts,
    count_values,
    slice_texts_by_bytes,
)
from citygauge.llm.transducer import ABSENT, MAX_TERM_LENGTH, Transducer
from citygauge.llm.words import Runs
from citygauge.operators.series import Series
from citygauge.session import materialize, stored

_COUNT_KEYS = ("lang", "source", "ordinal", "term")


def is_term_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercased UTF-8 `data` that belong to terms."""
    return (data - np.uint8(ord("a")) < 26) | (data >= 0x80)


def vocabulary(texts_df: DataFrame, min_documents: int) -> DataFrame:
    """Return ``(lang, term, ordinal, n_documents, n)`` for terms in at least `min_documents` documents.

    Counts are per language. Ordinals start at 0 within each language and follow UTF-8 byte order.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in _slice_batches_by_language(batches):
            runs = Runs.of(batch["text"], is_term_byte)
            langs = batch["lang"].dictionary_encode()
            terms = runs.strings().dictionary_encode()
            doc_term_keys, counts = count_values(
                runs.rows << 32 | terms.indices.to_numpy()
            )
            lang_ids = langs.indices.to_numpy().astype(np.int64)
            keys = pa.array(
                lang_ids[doc_term_keys >> 32] << 32 | doc_term_keys & 0xFFFFFFFF
            ).dictionary_encode()
            key_indices = keys.indices.to_numpy()
            keys = keys.dictionary.to_numpy()
            yield pa.table(
                {
                    "lang": langs.dictionary.take(keys >> 32),
                    "term": terms.dictionary.take(keys & 0xFFFFFFFF),
                    "n_documents": np.bincount(key_indices),
                    "n": np.bincount(key_indices, counts).astype(np.int64),
                }
            )

    partial_counts_df = texts_df.select("lang", "text").mapInArrow(
        lambda batches: sum_partial_counts(count_batches(batches), ["lang", "term"]),
        "lang string, term string, n_documents long, n long",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_documents", "n")]
    totals_df = partial_counts_df.groupBy("lang", "term").agg(*sum_exprs)
    frequent_df = materialize(totals_df.where(F.col("n_documents") >= min_documents))
    numbered_df = Series.of(frequent_df, ["lang"], ["term"]).numbered(
        frequent_df, "place"
    )
    return materialize(
        numbered_df.selectExpr(*frequent_df.columns, "place - 1 AS ordinal")
    )


def count_vocabulary_terms(
    texts_df: DataFrame, terms: DataFrame, max_transducer_bytes: int
) -> DataFrame:
    """Count occurrences of the vocabulary `terms` in `texts_df`, as ``(lang, source, ordinal, n)``.

    `max_transducer_bytes` caps the total size of the terms in the transducer. It does not affect the
    result.
    """
    selected_df, min_excluded_bytes = _select_frequent_terms(
        terms, max_transducer_bytes
    )
    lexicon_rows = (
        selected_df.groupBy().applyInArrow(_build, "lexicon binary").collect()
    )
    lexicon_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        [bytes(row.lexicon) for row in lexicon_rows]
    )
    lexicons = WorkerLocal(
        texts_df.sparkSession,
        lambda: list(map(cloudpickle.loads, lexicon_broadcast.value)),
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in _slice_batches_by_language(batches):
            runs = Runs.of(batch["text"], is_term_byte)
            ordinals = np.full(len(runs.rows), ABSENT)
            for lexicon in lexicons.get():
                ordinals = lexicon.read(runs, batch["lang"])
            is_matched = ordinals != ABSENT
            yield _count_by_source(batch, runs.rows[is_matched], ordinals[is_matched])
            if min_excluded_bytes is not None:
                unmatched_runs = runs.only(
                    ~is_matched & (runs.ends - runs.starts >= min_excluded_bytes)
                )
                unmatched_terms = unmatched_runs.strings().dictionary_encode()
                yield _count_by_source(
                    batch,
                    unmatched_runs.rows,
                    unmatched_terms.indices.to_numpy(),
                    unmatched_terms.dictionary,
                )

    partial_counts_df = texts_df.select("lang", "source", "text").mapInArrow(
        lambda batches: sum_partial_counts(count_batches(batches), _COUNT_KEYS),
        "lang string, source string, ordinal long, term string, n long",
    )
    totals_df = stored(
        partial_counts_df.groupBy(*_COUNT_KEYS).agg(F.sum("n").alias("n")),
        "term-counts",
    )
    matched_df = totals_df.where("ordinal IS NOT NULL").drop("term")
    if min_excluded_bytes is None:
        return matched_df
    unmatched_df = totals_df.where("ordinal IS NULL").drop("ordinal")
    joined_df = unmatched_df.join(
        terms.select("lang", "term", "ordinal").hint("merge"), ["lang", "term"]
    )
    return matched_df.unionByName(materialize(joined_df.drop("term")))


@dataclass(frozen=True)
class Lexicon:
    """Term-to-ordinal lookup backed by a transducer with one term list per language.

    If it holds only part of the vocabulary, `ordinals` maps list positions to vocabulary ordinals.
    """

    langs: pa.Array
    transducer: Transducer
    list_starts: np.ndarray
    ordinals: np.ndarray | None

    @classmethod
    def of(cls, terms: pa.Table) -> "Lexicon":
        """Build a lexicon from a subset of vocabulary rows."""
        terms = terms.sort_by([("lang", "ascending"), ("term", "ascending")])
        langs = terms["lang"].combine_chunks().dictionary_encode()
        offsets = find_run_offsets(langs.indices.to_numpy())
        ordinals = terms["ordinal"].to_numpy()
        has_gaps = (ordinals[offsets[1:] - 1] + 1 != np.diff(offsets)).any()
        transducer = Transducer.build(terms["term"].combine_chunks(), offsets[:-1])
        return cls(
            langs.dictionary, transducer, offsets[:-1], ordinals if has_gaps else None
        )

    def read(self, runs: Runs, langs: pa.Array) -> np.ndarray:
        """Look up each run's ordinal in the language of its text, returning `ABSENT` if not found."""
        list_ids = (
            pc.index_in(langs, self.langs).fill_null(ABSENT).to_numpy()[runs.rows]
        )
        term_ids = self.transducer.read(runs.data, runs.starts, runs.ends, list_ids)
        is_term = (list_ids != ABSENT) & (term_ids != ABSENT)
        if self.ordinals is not None:
            term_ids = self.ordinals[self.list_starts[list_ids] + term_ids]
        return np.where(is_term, term_ids, ABSENT)


def _build(terms: pa.Table) -> pa.Table:
    release_memory()
    return pa.table({"lexicon": [cloudpickle.dumps(Lexicon.of(terms))]})


def _select_frequent_terms(
    terms: DataFrame, max_bytes: int
) -> tuple[DataFrame, int | None]:
    """Return the top terms by document frequency that fit, and the shortest excluded term's byte length."""
    term_bytes = F.octet_length("term")
    # Eight buckets per doubling of a 64-bit count gives at most about 500 rows to collect.
    frequency_bucket = F.when(
        term_bytes <= MAX_TERM_LENGTH, F.floor(8 * F.log2("n_documents"))
    ).otherwise(-1)
    buckets = terms.groupBy(frequency_bucket).agg(
        F.sum(term_bytes + F.octet_length("lang")), F.min(term_bytes)
    )
    buckets = sorted(buckets.collect(), reverse=True)
    cumulative_bytes = np.cumsum([n_bytes for _, n_bytes, _ in buckets])
    excluded_buckets = [
        row
        for row, total in zip(buckets, cumulative_bytes)
        if row[0] < 0 or total > max_bytes
    ]
    selected_df = terms.where(
        frequency_bucket > (excluded_buckets[0][0] if excluded_buckets else -1)
    )
    min_excluded_bytes = min(
        (min_bytes for _, _, min_bytes in excluded_buckets), default=None
    )
    return selected_df.select("lang", "term", "ordinal"), min_excluded_bytes


def _slice_batches_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole texts, sorting each batch by language to improve partial aggregation."""
    for batch in batches:
        sort_indices = pc.sort_indices(
            batch, [(name, "ascending") for name in batch.schema.names[:-1]]
        )
        batch = batch.take(sort_indices)
        yield from (
            batch[row_slice] for row_slice in slice_texts_by_bytes(batch["text"])
        )


def _count_by_source(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    term_ids: np.ndarray,
    terms: pa.Array | None = None,
) -> pa.Table:
    """Count `term_ids` by the language and source of their `rows`.

    The ids are indices into `terms` if it is given, and vocabulary ordinals otherwise.
    """
    langs, sources = (batch[name].dictionary_encode() for name in ("lang", "source"))
    n_sources = len(sources.dictionary)
    n_term_ids = int(term_ids.max(initial=0)) + 1
    row_group_ids = (
        langs.indices.to_numpy().astype(np.int64) * n_sources
        + sources.indices.to_numpy()
    )
    keys, counts = count_values(row_group_ids[rows] * n_term_ids + term_ids)
    key_group_ids, key_term_ids = np.divmod(keys, n_term_ids)
    return pa.table(
        {
            "lang": langs.dictionary.take(key_group_ids // n_sources),
            "source": sources.dictionary.take(key_group_ids % n_sources),
            "ordinal": (
                key_term_ids if terms is None else pa.nulls(len(counts), pa.int64())
            ),
            "term": (
                pa.nulls(len(counts), pa.string())
                if terms is None
                else terms.take(key_term_ids)
            ),
            "n": counts,
        }
    )
