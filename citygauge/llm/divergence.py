"""Term-distribution divergence between the sources of each language, and the terms that drive it.

Each source, and each language as a whole, has a smoothed probability distribution over the
language's vocabulary, in integer parts per billion. The per-term divergence of two distributions is
the triangular discrimination ``(p - q)^2 / (p + q)``, rounded down (Topsøe, 2000). All arithmetic
uses integers.

Counts are partitioned into tiles, each covering one block of term ordinals and two bands of
sources. This bounds task size regardless of source size, vocabulary size or number of sources.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citygauge.llm.term_counts import count_vocabulary_terms, vocabulary
from citygauge.llm.words import sanitize_text
from citygauge.session import materialize

# Additive smoothing: this is added to every term count.
PSEUDO_COUNT = 2

# Tile output: each row holds a source's partial sum against another source, or its divergence for
# one term ordinal.
_FINDINGS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "other": pa.string(),
        "ordinal": pa.int64(),
        "value": pa.int64(),
    }
)


@dataclass(frozen=True)
class DivergenceConfig:
    """Vocabulary and reporting settings. The last three fields only limit the work per task."""

    min_documents: int = 10
    top_terms: int = 10
    max_transducer_bytes: int = 16 << 20
    block_terms: int = 8192
    band_sources: int = 64

    def __post_init__(self):
        if (
            min(self.min_documents, self.top_terms, self.block_terms, self.band_sources)
            < 1
        ):
            raise ValueError("the counts and sizes of an audit must be at least 1")


def compute_source_divergence(
    docs: DataFrame,
    config: DivergenceConfig = DivergenceConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)`` rows for each source in each language.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents.
    In 'pair' rows, the items are all other sources of the language, and the value is the divergence
    summed over the vocabulary, or 0 if the vocabulary is empty. In 'term' rows, the items are the
    source's ``top_terms`` overrepresented terms, ranked by their divergence from the language.
    Ranks start at 1 in descending order of value, with ties broken by the item's UTF-8 sort order.

    A null text, language or source is treated as an empty string, and a source with no terms still
    gets 'pair' rows. Texts and terms are never truncated, and rows are not deduplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    column_map = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(
        [
            sanitize_text(docs[col].cast("string")).alias(alias)
            for alias, col in column_map.items()
        ]
    )
    terms = vocabulary(texts, config.min_documents)
    counts = count_vocabulary_terms(texts, terms, config.max_transducer_bytes)
    # Add the language-wide counts as an extra source with a null name.
    counts = counts.union(terms.selectExpr("lang", "string(NULL)", "ordinal", "n"))
    tile_results = materialize(
        _compare_sources(counts, _compute_source_totals(texts, counts), config)
    )

    def add_rank(df: DataFrame, tiebreak_col: str) -> DataFrame:
        window = Window.partitionBy("lang", "source").orderBy(
            F.desc("value"), tiebreak_col
        )
        return df.withColumn("rank", F.row_number().over(window))

    pair_groups = tile_results.where("other IS NOT NULL").groupBy(
        "lang", "source", "other"
    )
    pairs = add_rank(pair_groups.agg(F.sum("value").alias("value")), "other")
    top_terms = add_rank(tile_results.where("other IS NULL"), "ordinal").where(
        f"rank <= {config.top_terms}"
    )
    top_terms = top_terms.join(terms, ["lang", "ordinal"])
    return pairs.selectExpr(
        "lang", "source", "'pair' part", "other item", "value", "rank"
    ).union(top_terms.selectExpr("lang", "source", "'term'", "term", "value", "rank"))


def to_parts_per_billion(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute ``1 + floor(10^9 * counts / totals)`` by long division to avoid int64 overflow."""
    quotient, remainder = np.divmod(counts, totals)
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, totals)
        quotient = 1000 * quotient + digits
    return quotient + 1


def _compute_source_totals(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the ``total`` count per language and source, with the vocabulary size ``n_terms``."""
    all_sources = texts.select("lang", "source").distinct()
    totals = counts.unionByName(all_sources, allowMissingColumns=True).groupBy(
        "lang", "source"
    )
    totals = totals.agg(
        F.zeroifnull(F.sum("n")).alias("total"), F.count("n").alias("n_terms")
    )
    totals = materialize(totals)
    vocab_sizes = totals.where("source IS NULL").select("lang", "n_terms")
    return materialize(
        totals.drop("n_terms").join(vocab_sizes, "lang", "left").fillna(0, ["n_terms"])
    )


def _compare_sources(
    counts: DataFrame, source_totals: DataFrame, config: DivergenceConfig
) -> DataFrame:
    max_sources = (
        source_totals.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    )
    n_bands = math.ceil(max_sources / config.band_sources)

    def group_by_tile(df: DataFrame, block_expr: str) -> GroupedData:
        # Replicate each source's rows to pair its band with every band. Language-wide rows go only
        # to the diagonal tiles, where a band is paired with itself.
        band_expr = (
            f"if(source IS NULL, partner, int(pmod(xxhash64(source), {n_bands})))"
        )
        # Both sides of the cogroup derive from `counts`, so re-alias to avoid ambiguous columns.
        return (
            df.toDF(*df.columns)
            .selectExpr("*", f"{block_expr} AS block")
            .selectExpr("*", f"explode(sequence(0, {n_bands - 1})) AS partner")
            .selectExpr(
                "*",
                f"least({band_expr}, partner) AS low",
                f"greatest({band_expr}, partner) AS high",
            )
            .withColumn("is_low", F.expr(f"{band_expr} = low"))
            .drop("partner")
            .groupBy("lang", "block", "low", "high")
        )

    def process_tile(
        key: tuple, tile_counts: pa.Table, tile_sources: pa.Table
    ) -> pa.Table:
        lang, block, low_band, high_band = (scalar.as_py() for scalar in key)
        tile = _Tile(
            tile_counts, tile_sources, block * config.block_terms, config.block_terms
        )
        results = [tile.pair_sums(within_band=low_band == high_band)]
        if low_band == high_band:
            results.append(tile.telling_terms(config.top_terms))
        results = [
            table.append_column("lang", pa.repeat(lang, len(table)))
            for table in results
        ]
        return pa.concat_tables(
            [_FINDINGS_SCHEMA.empty_table(), *results], promote_options="default"
        )

    all_blocks_expr = (
        f"explode(sequence(0, greatest(n_terms - 1, 0) div {config.block_terms}))"
    )
    tiles = group_by_tile(counts, f"ordinal div {config.block_terms}")
    tiles = tiles.cogroup(group_by_tile(source_totals, all_blocks_expr))
    return tiles.applyInArrow(process_tile, from_arrow_schema(_FINDINGS_SCHEMA))


class _Tile:
    """Count and probability matrices for one block of terms, with one row per source."""

    def __init__(
        self, counts: pa.Table, sources: pa.Table, first_ordinal: int, block_terms: int
    ):
        self._sources = sources["source"].combine_chunks()
        self._first = first_ordinal
        self._is_source = self._sources.is_valid().to_numpy(zero_copy_only=False)
        self._is_low = sources["is_low"].to_numpy()
        n_terms = sources["n_terms"][0].as_py()
        self._counts = np.zeros(
            (len(sources), min(n_terms - first_ordinal, block_terms)), np.int64
        )
        rows = pc.index_in(counts["source"], self._sources).to_numpy()
        self._counts[rows, counts["ordinal"].to_numpy() - first_ordinal] = counts[
            "n"
        ].to_numpy()
        totals = sources["total"].to_numpy()[:, None] + PSEUDO_COUNT * n_terms
        self._p = to_parts_per_billion(self._counts + PSEUDO_COUNT, totals)

    def pair_sums(self, within_band: bool) -> pa.Table:
        """Sum the divergence over this tile's terms for each source pair, in both directions."""
        if within_band:
            pair_mask = np.triu(np.outer(self._is_source, self._is_source), 1)
        else:
            pair_mask = np.outer(self._is_low, ~self._is_low)
        sums = [
            _chi_square_terms(probs, self._p[mask]).sum(axis=1)
            for probs, mask in zip(self._p, pair_mask)
        ]
        left, right = np.nonzero(pair_mask)
        source, other = (
            self._sources.take(np.append(*sides))
            for sides in ((left, right), (right, left))
        )
        return pa.table(
            {"source": source, "other": other, "value": np.concatenate(2 * sums)}
        )

    def telling_terms(self, top_k: int) -> pa.Table:
        """Return each source's `top_k` overrepresented terms in this tile, breaking ties by ordinal."""
        lang_probs = self._p[~self._is_source].sum(axis=0)
        is_overrepresented = (self._counts > 0) & (self._p > lang_probs)
        scores = np.where(
            is_overrepresented, _chi_square_terms(self._p, lang_probs), -1
        )
        top_columns = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
        rows, ranks = np.nonzero(np.take_along_axis(scores, top_columns, axis=1) >= 0)
        columns = top_columns[rows, ranks]
        result = {"source": self._sources.take(rows), "ordinal": self._first + columns}
        return pa.table(result | {"value": scores[rows, columns]})


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
