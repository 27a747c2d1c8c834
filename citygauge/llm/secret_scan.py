"""Detect credentials in text and classify them as live or examples by how widely they are shared.

Regex patterns produce candidates. Distinct repositories and owners are then counted across the
corpus for each candidate's SHA-256 hash, never its raw value. A value with many owners is a copied
example, while a random-looking value with only one or two is probably a live credential.

The base patterns ``assign``, ``access`` and ``hex`` are reported regardless of the verdict. The
loose patterns would produce too many false positives, so they are reported only if they look live.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citygauge.llm.skew import quoted_col, lookup, unique_column_name
from citygauge.llm.words import sanitize_text
from citygauge.session import materialize


class SecretPattern(NamedTuple):
    """A regex whose last group captures the secret. Secrets below `min_length` are ignored."""

    name: str
    pattern: str
    min_length: int


# Each pattern is valid and has the same semantics in RE2 and in Python's ASCII mode.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
LOOSE_PATTERNS = (
    SecretPattern(
        "vendor",
        r"\b((?:gh[opsur]_|glpat-|xox[abpr]-|[sr]k_live_|sk-|AIza)[\w-]{16,})",
        20,
    ),
    SecretPattern("bearer", r"(?i:bearer) +([\w.~+/-]+=*)", 16),
    SecretPattern("url", r"://[^\s:/@]+:([^\s/@]+)@", 6),
    SecretPattern("opaque", r"([A-Za-z0-9+/_-]{32,}={0,2})", 32),
)
SECRET_PATTERNS = BASE_PATTERNS + LOOSE_PATTERNS

# Substrings that commonly mark placeholder values in documentation.
_PLACEHOLDER_PATTERN = re.compile(
    "(?i)example|sample|dummy|placeholder|changeme|your_|xxxx|123456"
)
_MIN_BITS_PER_CHARACTER = 2.5

_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "kind_no": pa.int32(),
        "end": pa.int64(),
        "value_hash": pa.string(),
        "looks_random": pa.bool_(),
        "match_start": pa.int64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "repository": pa.string(),
        "owner": pa.string(),
        "text_hash": pa.string(),
        "candidates": pa.list_(_CANDIDATE_TYPE),
    }
)


class SecretScan:
    """A secret scan over `docs`, with ownership given by `repository_col` and `owner_col`.

    A value is an ``example`` if it appears under at least `example_owners` owners and
    `example_repositories` repositories. Otherwise it is a ``placeholder`` if it doesn't look
    random, ``live`` if it has fewer than `example_owners` owners, and ``shared`` in all other cases.

    Null and empty texts contain no secrets, and long texts are scanned in full. Null owners or
    repositories count as a single unknown owner or repository. Duplicate rows get identical results
    and don't affect the counts. Empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        repository_col: str,
        owner_col: str,
        text_col: str = "text",
        example_owners: int = 3,
        example_repositories: int = 5,
    ):
        self._docs = docs
        self._text = sanitize_text(text_col)
        self._verdict = F.expr(
            f"""CASE WHEN n_owners >= {example_owners} AND n_repositories >= {example_repositories}
                     THEN 'example'
                     WHEN NOT looks_random THEN 'placeholder'
                     WHEN n_owners < {example_owners} THEN 'live'
                     ELSE 'shared' END"""
        )
        texts = docs.select(
            F.col(repository_col).cast("string").alias("repository"),
            F.col(owner_col).cast("string").alias("owner"),
            self._text.alias("text"),
        )
        scanned = materialize(
            texts.mapInArrow(_find_candidates, from_arrow_schema(_SCAN_RESULT_SCHEMA))
        )
        self._candidates = scanned.select(
            "repository", "owner", "text_hash", F.inline("candidates")
        )

    def ownership(self) -> DataFrame:
        """Return ``(value_hash, n_repositories, n_owners, verdict)`` for each candidate value."""
        # Each step aggregates map-side before the shuffle, so very common values don't cause skew.
        return (
            self._candidates.select("value_hash", "looks_random", "owner", "repository")
            .distinct()
            .groupBy("value_hash", "looks_random", "owner")
            .count()
            .groupBy("value_hash", "looks_random")
            .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
            .select(
                "value_hash",
                "n_repositories",
                "n_owners",
                self._verdict.alias("verdict"),
            )
        )

    def with_spans(self, name: str = "spans") -> DataFrame:
        """Add or replace the spans column `name`, leaving the other document columns unchanged.

        The column is an array of ``(kind, start, end, verdict, match_start)``, sorted by start and
        then by position in `SECRET_PATTERNS`. The secret begins at `start`, and the full match,
        such as ``token = ...``, at `match_start`. Offsets are in code points; `end` is exclusive.
        """
        occurrences = self._candidates.drop("repository", "owner", "looks_random")
        verdicts = self.ownership().select("value_hash", "verdict")
        classified = lookup(occurrences.distinct(), verdicts, ["value_hash"])
        kind = F.lit([spec.name for spec in SECRET_PATTERNS])[F.col("kind_no")].alias(
            "kind"
        )
        span = F.struct(kind, "start", "end", "verdict", "match_start").alias("span")
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "kind_no", span)))
        join_key = unique_column_name(
            "text_hash", self._docs.withColumn(name, F.lit(0))
        )
        spans_by_text = (
            classified.where(f"kind_no < {len(BASE_PATTERNS)} OR verdict = 'live'")
            .groupBy(F.col("text_hash").alias(join_key))
            .agg(sorted_spans["span"].alias(name))
        )
        docs = self._docs.withColumn(join_key, F.sha2(self._text, 256)).drop(name)
        passthrough_cols = [
            quoted_col(column) for column in docs.columns if column != join_key
        ]
        spans = F.coalesce(name, F.array()).alias(name)
        return lookup(docs, spans_by_text, [join_key], "left").select(
            *passthrough_cols, spans
        )


def redact(text: Column | str, spans: Column | str, mask: str = "[REDACTED]") -> Column:
    """Replace each range of `text` covered by `spans` with `mask`. Nulls are preserved.

    Only texts with spans are sent to Python, where each is redacted in a single pass.
    """

    def redact_text(value: str, starts: list[int], ends: list[int]) -> str:
        unmasked_parts, masked_end = [], 0
        for start, end in zip(starts, ends):
            if start >= masked_end:
                unmasked_parts.append(value[masked_end:start])
            masked_end = max(masked_end, end)
        return mask.join([*unmasked_parts, value[masked_end:]])

    def redact_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array([row[0] and redact_text(*row) for row in rows], pa.string())

    spans = F.col(spans) if isinstance(spans, str) else spans
    text_to_redact = F.when(F.size(spans) > 0, sanitize_text(text))
    redacted = F.arrow_udf(redact_batch, "string")(
        text_to_redact, spans["start"], spans["end"]
    )
    return F.coalesce(redacted, text)


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefilter with RE2 to the few texts that match, then find the match offsets in Python."""
    for batch in batches:
        batch = batch.filter(
            pc.match_substring_regex(
                batch["text"], "|".join(spec.pattern for spec in SECRET_PATTERNS)
            )
        )
        texts = batch["text"].to_pylist()
        candidates = [[] for _ in texts]
        for pattern_index, spec in enumerate(SECRET_PATTERNS):
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], spec.pattern)
            ):
                candidates[row] += _find_matches(
                    texts[row], pattern_index, candidates[row]
                )
        hashes = [_sha256(text) for text in texts]
        yield pa.record_batch(
            [batch["repository"], batch["owner"], hashes, candidates],
            _SCAN_RESULT_SCHEMA,
        )


def _find_matches(
    text: str, pattern_index: int, prior_matches: list[tuple]
) -> list[tuple]:
    """Return one pattern's matches. Loose patterns skip spans already in `prior_matches`."""
    spec, matches = SECRET_PATTERNS[pattern_index], []
    seen_spans = (
        {(start, end) for start, _, end, *_ in prior_matches}
        if spec in LOOSE_PATTERNS
        else ()
    )
    for match in re.finditer(spec.pattern, text, re.ASCII):
        value, (start, end) = match[1], match.span(1)
        if len(value) >= spec.min_length and (start, end) not in seen_spans:
            matches.append(
                (
                    start,
                    pattern_index,
                    end,
                    _sha256(value),
                    _looks_random(value),
                    match.start(),
                )
            )
    return matches


def _looks_random(value: str) -> bool:
    """Check for frequent letter/digit transitions, high entropy and no placeholder marker."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in frequencies)
    n_transitions = len(re.findall(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", value))
    is_mixed = n_transitions >= len(value) / 16
    return (
        is_mixed
        and entropy >= _MIN_BITS_PER_CHARACTER
        and not _PLACEHOLDER_PATTERN.search(value)
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
