"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Shingles are ordered by ascending document frequency. Two sets that share at least ``o`` shingles
must share ``m`` among the first ``size - o + m`` of each. A longer prefix costs more index hits but
leaves fewer pairs to verify, so each document picks its own ``m`` from estimates of both costs
(Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012).

1. Documents are hash-partitioned into chunks of bounded size. Each chunk emits its shingle counts
   as packed arrays, which are aggregated into global counts and returned to it. Even a shingle that
   occurs in a third of all documents therefore shuffles only one number per chunk.
2. Shingles that occur once cannot be shared and only occupy positions at the start of the prefix.
   Most documents have no other prefix shingles and are pruned here. Equal sets are deduplicated.
3. Each prefix shingle picks the id of one of its sets as a bucket key, and each set is replicated
   to the buckets of its prefix. This co-locates similar sets, and replication stays low because
   their shingles mostly pick the same bucket.
4. A task indexes the prefixes of the sets in a bucket, counts matches and verifies the pairs that
   have enough. Skewed buckets are split into tiles of bounded size. Candidate pairs are never
   shuffled.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citygauge.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    flat,
    concat_ranges,
    count_values,
)
from citygauge.llm.skew import (
    lookup,
    label_connected_components,
    assign_tiles,
    join_key_summary,
)
from citygauge.llm.words import iter_shingle_sets, sanitize_text
from citygauge.session import materialize

# Verifying this many shingles of a pair costs about as much as handling one index hit.
_SHINGLES_PER_HIT = 16

# A set's weight is its shared shingle count. This minimum bounds the number of sets per block.
_MIN_SET_WEIGHT = 512

# Global counts are quantized to one byte, on a log scale with this many steps per doubling.
_STEPS_PER_DOUBLING = 6

_TILE_KEYS = ("bucket", "low_block", "high_block")

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "set_key": pa.binary(),
        "matches": pa.int64(),
        "n_indexed": pa.int32(),
        "n_prefix": pa.int32(),
        "shared": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PrefixRule:
    """Computes prefix lengths and overlap bounds for a similarity `threshold`."""

    threshold: Fraction
    max_matches: int

    def spare(self, size: int) -> int:
        """Return the maximum number of a set's shingles that a similar set may lack."""
        return size - math.ceil(size * self.threshold)

    def choose_matches(self, counts: np.ndarray) -> int:
        """Return the cheapest number of required prefix matches, given ascending document counts.

        A prefix's index hits are bounded by the occurrences of its shingles in other documents. A
        candidate needs ``m`` of those hits, at least one of them within the shortest prefix.
        """
        max_missing = self.spare(len(counts))
        hits = np.cumsum(counts[: max_missing + self.max_matches] - 1.0)[max_missing:]
        candidates = np.minimum(hits[0], hits / np.arange(1, len(hits) + 1))
        return int(np.argmin(hits + candidates * len(counts) / _SHINGLES_PER_HIT)) + 1

    def overlap(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap for two similar sets whose sizes sum to `total_size`."""
        return -(
            -total_size
            * self.threshold.numerator
            // sum(self.threshold.as_integer_ratio())
        )

    def indexed_length(self, size: int) -> int:
        """Return the prefix length to index, so larger sets can probe with any match count."""
        return min(size, size - self.overlap(2 * size) + self.max_matches)

    def prefix_length(self, size: int, matches: int) -> int:
        """Return the longer of the indexed prefix length and the probe length for `matches`."""
        return max(self.spare(size) + matches, self.indexed_length(size))


class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    A text with fewer than `width` words has one shingle. A null text or one without words has none
    and is never linked. Texts are not truncated. Rows with a null id are dropped, repeated rows are
    treated as ordinary duplicates, and different texts with the same id count as linked if each has
    any link. Extra columns are ignored. Empty input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        max_matches: int = 6,
        id_col: str = "doc_id",
        text_col: str = "text",
        chunk_bytes: int = 4 << 20,
        block_shingles: int = 1 << 19,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._rule = PrefixRule(
            Fraction(threshold).limit_denominator(10**6), max_matches
        )
        texts = docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        ).where("doc_id IS NOT NULL")
        self._profiles = materialize(_profiles(texts, self._rule, width, chunk_bytes))
        self._block_shingles = block_shingles

        # Each chunk emits a set's full profile only once, under its smallest id in that chunk.
        self._described = self._profiles.dropna().withColumnRenamed("doc_id", "id")
        set_prefixes = self._described.selectExpr(
            "id",
            "set_key",
            "n_indexed",
            "slice(shared, 1, n_prefix) AS prefix",
            "1 - size(shared) / size AS own_share",
            f"greatest(size(shared), {_MIN_SET_WEIGHT}) AS weight",
        )
        min_id_row = F.min_by(F.struct("*"), "id").alias("first")
        self._sets = materialize(
            set_prefixes.groupBy("set_key").agg(min_id_row).select("first.*")
        )

    def members(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, representative_id)``, the smallest id with an equal set."""
        return self._per_document(self._sets, "representative_id")

    def links(self) -> DataFrame:
        """Return ``(a, b, jaccard)`` for each pair of similar representatives, with ``a < b``."""
        bucketed = self._hub_visits().withColumn("label", F.col("id"))
        return self._join(
            assign_tiles(bucketed, self._block_shingles), every_link=True
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)``, the smallest id in each component.

        In a skewed bucket, each set is first joined within two random blocks, which connects most
        of any near-duplicate cluster. A second pass joins the pairs that are still unconnected, so
        no link is missed and large clusters avoid an all-pairs comparison.
        """
        bucketed = self._hub_visits()
        n_blocks = F.ceil(F.sum("weight") / self._block_shingles).alias("n_blocks")
        skewed_buckets = materialize(
            bucketed.groupBy("bucket").agg(n_blocks).where("n_blocks > 1")
        )
        bucketed = lookup(bucketed, skewed_buckets, ["bucket"], "left")
        salts = ", ".join(
            f"nvl(pmod(xxhash64(id, {seed}), 2 * n_blocks), 0)" for seed in (1, 2)
        )
        blocks = bucketed.selectExpr(
            "*", f"explode(array_distinct(array({salts}))) AS block"
        )
        blocks = blocks.selectExpr(
            "*", "id AS label", "block AS low_block", "block AS high_block"
        )
        labels = label_connected_components(self._join(blocks, every_link=False))

        if not skewed_buckets.isEmpty():
            skewed_sets = bucketed.where("n_blocks > 1").join(labels, "id", "left")
            skewed_sets = materialize(
                skewed_sets.withColumn("label", F.coalesce("label", "id"))
            )
            new_links = self._join(
                assign_tiles(skewed_sets, self._block_shingles), every_link=False
            )
            labels = label_connected_components(
                new_links.select("a", "b").union(labels)
            )
        labelled = self._sets.join(labels, "id", "left").withColumn(
            "id", F.coalesce("label", "id")
        )
        return self._per_document(labelled, "component_id")

    def _per_document(self, sets: DataFrame, output_col: str) -> DataFrame:
        """Map each document to its set's ``id`` in `sets`, or to its own if it has no set key."""
        documents = self._profiles.select("doc_id", "size", "set_key")
        keyed = lookup(documents.dropna(), sets.select("set_key", "id"), ["set_key"])
        singletons = documents.where("set_key IS NULL").select(
            "doc_id", "size", "doc_id"
        )
        return (
            keyed.select("doc_id", "size", "id")
            .union(singletons)
            .toDF("doc_id", "n_shingles", output_col)
        )

    def _hub_visits(self) -> DataFrame:
        """Assign each set to the ``bucket`` of every prefix shingle on which it may match."""
        postings = self._sets.selectExpr(
            "id",
            "own_share",
            "weight",
            "n_indexed",
            "posexplode(prefix) AS (nth, shingle)",
        )
        bucket_expr = "if(count(*) > 1 AND any(nth < n_indexed), min(struct(own_share, id)).id, NULL)"
        bucketed = join_key_summary(postings, "shingle", F.expr(bucket_expr))
        bucketed = bucketed.selectExpr(
            "id", "summary AS bucket", "weight", "true AS is_indexed"
        )
        return materialize(bucketed.distinct())

    def _join(self, assignments: DataFrame, every_link: bool) -> DataFrame:
        """Replicate the sets to their tiles in `assignments` and self-join each tile."""
        tiles = F.collect_list(F.struct(*_TILE_KEYS, "block", "label")).alias("places")
        sets = self._described.select("id", "size", "matches", "n_prefix", "shared")
        tiled_sets = lookup(sets, assignments.groupBy("id").agg(tiles), ["id"])
        by_tile = tiled_sets.select(*sets.columns, F.inline("places")).groupBy(
            *_TILE_KEYS
        )
        rule = self._rule
        return by_tile.applyInArrow(
            lambda tile: _join_tile(tile, rule, every_link),
            "a long, b long, jaccard double",
        )


def _join_tile(tile: pa.Table, rule: PrefixRule, every_link: bool) -> pa.Table:
    """Return the links between a tile's sets that have different labels.

    If `every_link` is false, return only enough links to connect them. In a two-block tile, only
    cross-block pairs are compared. Each set probes the sets after it in descending size order.
    """
    tile = tile.sort_by([("size", "descending"), ("id", "ascending")])
    columns = "id", "size", "matches", "n_prefix", "label", "block"
    ids, sizes, min_matches, n_prefix, labels, blocks = (
        tile[name].to_numpy() for name in columns
    )
    join_sides = (
        blocks
        if tile["low_block"][0] != tile["high_block"][0]
        else np.arange(len(tile))
    )
    shared = tile["shared"].combine_chunks()
    lengths = shared.value_lengths().to_numpy()
    offsets = sizes_to_offsets(lengths)
    prefix_offsets = sizes_to_offsets(n_prefix)
    shingles = shared.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)

    # A posting holds a packed (shingle, set) key and the set's suffix length from that shingle on.
    positions = concat_ranges(offsets[:-1], n_prefix)
    set_indices = np.repeat(np.arange(len(tile)), n_prefix)
    postings = np.stack(
        [shingles[positions] << 32 | set_indices, offsets[set_indices + 1] - positions]
    )
    index = postings.take(np.argsort(postings[0]), axis=1)
    # Sets in a large component would mostly hit each other, so they probe an index that omits it.
    excluded_set = 0
    filtered_index = index
    wasted_hits = 0

    in_probe_set = np.zeros(len(shingles), bool)
    links = [np.empty((4, 0), np.int64)]
    for a in range(len(tile) - 1):
        keys, suffix_lengths = (
            filtered_index if labels[a] == labels[excluded_set] else index
        )
        probe_keys, probe_suffix_lengths = postings[
            :, prefix_offsets[a] : prefix_offsets[a + 1]
        ]
        starts, stops = np.searchsorted(keys, [probe_keys + 1, probe_keys | 0xFFFFFFFF])
        hits = concat_ranges(starts, stops - starts)
        b = keys[hits] & 0xFFFFFFFF
        is_unconnected = labels[b] != labels[a]
        wasted_hits += np.count_nonzero(~is_unconnected)
        if wasted_hits > index.shape[1]:
            excluded_set, wasted_hits = a, 0
            filtered_index = index.compress(
                labels[index[0] & 0xFFFFFFFF] != labels[a], axis=1
            )

        overlap_bound = (
            np.minimum(
                np.repeat(probe_suffix_lengths, stops - starts), suffix_lengths[hits]
            )
            + min_matches[a]
        )
        is_match = (
            is_unconnected
            & (join_sides[b] != join_sides[a])
            & (overlap_bound > rule.overlap(sizes[a] + sizes[b]))
        )
        b, n_matches = count_values(b[is_match])
        if len(b := b[n_matches >= min_matches[a]]) == 0:
            continue

        in_probe_set[shingles[offsets[a] : offsets[a + 1]]] = True
        in_both = in_probe_set[shingles[concat_ranges(offsets[b], lengths[b])]]
        in_probe_set[shingles[offsets[a] : offsets[a + 1]]] = False
        overlaps = np.add.reduceat(in_both, sizes_to_offsets(lengths[b])[:-1])
        total_sizes = sizes[a] + sizes[b]
        is_link = overlaps >= rule.overlap(total_sizes)
        links.append(
            np.stack([np.full(len(b), ids[a]), ids[b], overlaps, total_sizes])[
                :, is_link
            ]
        )
        if not every_link:
            labels = np.where(np.isin(labels, labels[b[is_link]]), labels[a], labels)

    a, b, overlaps, total_sizes = np.hstack(links)
    jaccard = overlaps / (total_sizes - overlaps)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b), "jaccard": jaccard})


def _profiles(
    texts: DataFrame, rule: PrefixRule, width: int, chunk_bytes: int
) -> DataFrame:
    """Compute each document's set size and, unless pruned, its shared shingles, rarest first."""
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_chunks = n_ranges = max(math.ceil(n_bytes / chunk_bytes), parallelism)

    def compute_count_keys(sets: list[np.ndarray]) -> np.ndarray:
        """Key each shingle by a hash range and a 32-bit tag, which halves the shuffle size.

        Rare key collisions overestimate a shingle's frequency but do not affect the join result.
        """
        shingles = np.concatenate(sets)
        return (((shingles >> 32) * n_ranges) >> 32 << 32) | (shingles & 0xFFFFFFFF)

    def count_shingles(chunk: pa.Table) -> pa.Table:
        sets = list(iter_shingle_sets(chunk["text"].combine_chunks(), width))
        keys, counts = count_values(compute_count_keys(sets))
        used_ranges, sizes = count_values(keys >> 32)
        return pa.table(
            {
                "range": used_ranges.astype(np.int64),
                "sender": np.full(len(sizes), chunk["chunk"][0].as_py()),
                "tags": build_binary_array(
                    sizes_to_offsets(sizes), keys.astype(np.uint32)
                ),
                "counts": build_binary_array(
                    sizes_to_offsets(sizes), counts.astype(np.uint32)
                ),
            }
        )

    def build_profiles(chunk: pa.Table, chunk_totals: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("doc_id")
        sets = list(iter_shingle_sets(chunk["text"].combine_chunks(), width))
        quantized = flat(chunk_totals.sort_by("range")["totals"].combine_chunks())[1]
        totals = 2 ** (quantized / np.float32(_STEPS_PER_DOUBLING))
        counts = totals[np.unique(compute_count_keys(sets), return_inverse=True)[1]]
        counts_per_set = np.split(
            counts, np.cumsum([len(shingles) for shingles in sets])
        )
        seen_keys = set()
        rows = [
            {
                "doc_id": doc_id,
                "size": len(shingles),
                **_build_set_profile(shingles, counts, rule, seen_keys),
            }
            for doc_id, shingles, counts in zip(
                chunk["doc_id"].to_pylist(), sets, counts_per_set
            )
        ]
        return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)

    def group_by_chunk():
        chunk_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks))
        return (
            texts.select(chunk_id, "*").toDF("chunk", "doc_id", "text").groupBy("chunk")
        )

    partial_counts = group_by_chunk().applyInArrow(
        count_shingles, "range long, sender long, tags binary, counts binary"
    )
    global_counts = partial_counts.groupBy("range").applyInArrow(
        _add_up, "range long, sender long, totals binary"
    )
    cogrouped = group_by_chunk().cogroup(global_counts.groupBy("sender"))
    return cogrouped.applyInArrow(build_profiles, from_arrow_schema(_PROFILE_SCHEMA))


def _add_up(sent: pa.Table) -> pa.Table:
    """Sum partial counts by tag and return each chunk's quantized totals in its own tag order."""
    offsets, tags = flat(sent["tags"].combine_chunks())
    tag_indices = np.unique(tags.view(np.uint32), return_inverse=True)[1]
    totals = np.bincount(
        tag_indices, flat(sent["counts"].combine_chunks())[1].view(np.uint32)
    )
    quantized = np.minimum(np.round(np.log2(totals) * _STEPS_PER_DOUBLING), 255).astype(
        np.uint8
    )
    packed_totals = build_binary_array(offsets // 4, quantized[tag_indices])
    return sent.select(["range", "sender"]).append_column("totals", packed_totals)


def _build_set_profile(
    shingles: np.ndarray, counts: np.ndarray, rule: PrefixRule, seen_keys: set
) -> dict:
    size = len(shingles)
    n_unshared = int(np.count_nonzero(counts == 1))
    if size == 0 or n_unshared > rule.spare(size):
        return {}
    set_key = hashlib.blake2b(shingles, digest_size=16).digest()
    if set_key in seen_keys:
        return {"set_key": set_key}
    seen_keys.add(set_key)
    order = np.argsort(counts, kind="stable")
    min_matches = rule.choose_matches(counts[order])
    return {
        "set_key": set_key,
        "matches": min_matches,
        "n_indexed": rule.indexed_length(size) - n_unshared,
        "n_prefix": rule.prefix_length(size, min_matches) - n_unshared,
        "shared": shingles[order[n_unshared:]].view(np.int64),
    }
