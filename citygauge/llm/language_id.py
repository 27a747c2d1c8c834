"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, in descending order of
frequency. N-grams are extracted from lowercased runs of letters padded with a space on each side.
The distance from a text to a language is the out-of-place measure: the sum of the differences
between each n-gram's ranks in the two profiles.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge.llm.batches import WorkerLocal, count_values, slice_texts_by_bytes
from citygauge.llm.words import sanitize_text

UNDETERMINED = "und"

_SPACE_CODE_POINT = 0x20
_CODE_POINT_BITS = 21
_CHARS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language ranks of the sorted `ngrams`, with -1 for n-grams missing from a profile."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        size: int = 800,
        max_languages: int = 1000,
        text_col: str = "text",
        language_col: str = "lang",
    ) -> "LanguageProfiles":
        """Fit profiles of `size` n-grams on the full text of every row with a non-null language.

        Frequency ties are broken by code point order. Rows are not deduplicated.
        """
        spark = docs.sparkSession
        lowercase_table = WorkerLocal(spark, _build_lowercase_table)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in batch["language"].unique():
                    texts = batch["text"].filter(pc.equal(batch["language"], language))
                    for text_slice in slice_texts_by_bytes(texts):
                        joined = " ".join(texts[text_slice].to_pylist())
                        ngrams, counts = count_ngrams(joined, lowercase_table.get())
                        columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                        yield pa.record_batch(columns, names=["language", "ngram", "n"])

        labelled = docs.select(
            F.col(language_col).cast("string").alias("language"),
            sanitize_text(text_col).alias("text"),
        ).where("language IS NOT NULL")
        counts = labelled.mapInArrow(
            count_partition, "language string, ngram long, n long"
        )
        totals = counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))
        rank = F.row_number().over(
            Window.partitionBy("language").orderBy(F.desc("n"), "ngram")
        )
        ranked = totals.withColumn("rank", rank).where(F.col("rank") <= size)
        top_ngrams = ranked.limit(size * max_languages + 1).toArrow()

        languages, language_indices = np.unique(
            top_ngrams["language"].to_numpy(), return_inverse=True
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"{language_col} holds more than {max_languages} languages"
            )
        ngrams, ngram_indices = np.unique(
            top_ngrams["ngram"].to_numpy(), return_inverse=True
        )
        ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
        ranks[ngram_indices, language_indices] = top_ngrams["rank"].to_numpy() - 1
        return cls(languages.tolist(), ngrams, ranks, size)

    def identify(self, text: Column | str, text_profile_size: int = 300) -> Column:
        """Return a struct column with the nearest ``language`` and a ``score`` for the full text.

        The score is 1 if all n-gram ranks match the profile and 0 if no n-gram is in the profile.
        Ties go to the language that sorts first. The result is `UNDETERMINED` with score 0 if the
        text is null or has no letters, or if no profiles were fitted.
        """
        lowercase_table = WorkerLocal(SparkSession.active(), _build_lowercase_table)

        def identify_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                self._nearest(
                    *count_ngrams(text.as_py(), lowercase_table.get()),
                    text_profile_size,
                )
                for text in texts
            ]
            return pa.array(
                predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
            )

        # Marked non-deterministic so that Catalyst doesn't repeat the call inside filters.
        udf = F.arrow_udf(
            identify_batch, "language string, score double"
        ).asNondeterministic()
        return udf(sanitize_text(text))

    def _nearest(
        self, ngrams: np.ndarray, counts: np.ndarray, profile_size: int
    ) -> tuple[str, float]:
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        sort_keys = np.sort(np.arange(len(ngrams)) - (counts << 32))[
            : min(profile_size, self.size)
        ]
        profile = ngrams[sort_keys & 0xFFFFFFFF]
        ngram_indices = np.minimum(
            np.searchsorted(self.ngrams, profile), len(self.ngrams) - 1
        )
        ranks = self.ranks[ngram_indices]
        is_ranked = (self.ngrams[ngram_indices] == profile)[:, None] & (ranks >= 0)
        out_of_place = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(is_ranked, out_of_place, self.size).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            len(profile) * self.size
        )


def count_ngrams(
    text: str, lowercase_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams, each bit-packed into an int64, and their counts."""
    code_points = lowercase_table[
        np.frombuffer(f" {text}  ".encode("utf-32-le"), "<u4")
    ]
    partial_counts = []
    for start in range(0, len(code_points) - 2, _CHARS_PER_BATCH):
        window = code_points[start : start + _CHARS_PER_BATCH + 2].astype(np.int64)
        is_letter = window != _SPACE_CODE_POINT
        unigrams = window[:-2] << 2 * _CODE_POINT_BITS
        bigrams = unigrams | (window[1:-1] << _CODE_POINT_BITS)
        first_is_letter = is_letter[:-2]
        middle_is_letter = is_letter[1:-1]
        ngrams = (
            unigrams[first_is_letter],
            bigrams[first_is_letter | middle_is_letter],
            (bigrams | window[2:])[middle_is_letter],
        )
        partial_counts.append(count_values(np.concatenate(ngrams)))
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(ngram_indices, counts).astype(np.int64)


def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE_CODE_POINT, np.int32)
    characters = np.arange(len(table), dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(characters)
    table[is_letter] = [
        ord(letter.lower()[0]) for letter in characters[is_letter].tolist()
    ]
    return table
