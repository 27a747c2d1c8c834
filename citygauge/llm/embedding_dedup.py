"""Near-duplicate embeddings, found by cross-polytope LSH and verified by exact cosine similarity.

Vectors that share a bucket are compared within a task, which returns link counts and a spanning
forest instead of pairs. Only ids are shuffled to the buckets at first; a vector is joined in only
if it has candidates there. Large duplicate groups skip pairwise comparison: identical vectors are
deduplicated, and vectors within half the threshold angle of a hot bucket's centroid form a clique,
since any two of them must meet the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygauge.llm.batches import (
    sizes_to_offsets,
    splitmix64,
    concat_ranges,
    find_run_offsets,
)
from citygauge.llm.cross_polytope import CrossPolytopeHash, normalize_rows
from citygauge.llm.skew import (
    HOT_KEY_ROWS,
    compute_component_labels,
    lookup,
    salted_join,
    label_connected_components,
    assign_tiles,
)
from citygauge.session import materialize

_FINGERPRINT = ["print_a", "print_b"]
_COMPONENTS_AT_ONCE = 1 << 18
_LINKS = ["id", "n_links", "root"]
_TILE = ["bucket", "low_block", "high_block"]


def near_duplicates(
    vectors: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.995,
    n_probes: int = 8,
    max_cliques: int = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(id, n_links, component_id)`` for each vector.

    ``component_id`` is the minimum id in the vector's connected component. Linked vectors have a
    similarity of at least `cosine` in double precision. A pair exactly at the threshold is found
    with probability `recall`, and closer pairs with higher probability. Hot buckets beyond the
    `max_cliques` largest are compared exhaustively, tile by tile.

    A vector that is null, empty or zero, or contains a null or non-finite component, has no links.
    Shorter vectors are treated as zero-padded. Rows with a null id are dropped, and duplicate ids
    keep the greatest vector. Other columns are ignored. Empty input returns no rows.

    The hash width covers 99% of the vectors. Longer vectors are feature-hashed to that width, which
    approximately preserves angles, and are still verified at full length.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("cosine and recall must lie between 0 and 1")
    df = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    # Keep float32 input as is to halve the shuffle size; it is upcast to double for comparison.
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    fingerprints = {name: F.xxhash64(F.lit(name), "vector") for name in _FINGERPRINT}
    df = df.where("id IS NOT NULL").groupBy("id").agg(F.max("vector").alias("vector"))
    df = materialize(df.withColumns({"is_usable": is_valid, **fingerprints}))
    valid_df = df.where("is_usable")

    p99_expr = "percentile_disc(0.99) WITHIN GROUP (ORDER BY size(vector))"
    n_vectors, dimension = valid_df.selectExpr(
        "count(*)", f"int(coalesce({p99_expr}, 1))"
    ).first()
    lsh = CrossPolytopeHash.tuned(n_vectors, dimension, cosine, recall, n_probes, seed)
    distinct_df = valid_df.groupBy(_FINGERPRINT).agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    primary_bucket = _make_bucket_udf(replace(lsh, n_tables=1, n_probes=1))("vector")[0]
    distinct_df = materialize(distinct_df.withColumn("home", primary_bucket))
    hashed_df = distinct_df.withColumn("buckets", _make_bucket_udf(lsh)("vector"))
    labelled_df = _assign_clique_labels(
        hashed_df,
        _compute_hot_bucket_centroids(distinct_df, dimension, max_cliques),
        cosine,
    )
    candidates_df = materialize(_assign_candidate_tiles(labelled_df, n_probes))
    candidates_df = salted_join(
        candidates_df, distinct_df.select("id", "copies", "vector"), ["id"]
    )
    links_df = materialize(
        _find_cross_label_links(candidates_df, lsh, cosine, dimension)
    )

    edges_df = (
        labelled_df.select("id", "label")
        .union(links_df.select("id", "root"))
        .toDF("a", "b")
    )
    components_df = label_connected_components(edges_df.where("a != b")).toDF(
        "id", "component_id"
    )
    per_vector_df = (
        labelled_df.select(*_FINGERPRINT, "id", "label_size")
        .join(
            links_df.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(components_df, "id", "left")
        .selectExpr(
            *_FINGERPRINT,
            "label_size - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )
    members_df = valid_df.select("id", *_FINGERPRINT)
    linked_df = lookup(
        members_df, per_vector_df.where("n_links > 0"), _FINGERPRINT, "left"
    )
    invalid_df = df.where("NOT is_usable").select("id")
    return linked_df.unionByName(invalid_df, allowMissingColumns=True).selectExpr(
        "id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )


def _normalize_components(
    vectors: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalize the vectors and return the row index, column index and value of each element."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    starts = sizes_to_offsets(sizes)[:-1]
    values /= np.maximum.reduceat(np.abs(values), starts)[rows]
    values /= np.sqrt(np.add.reduceat(values * values, starts))[rows]
    return rows, concat_ranges(0, sizes), values


def _to_unit_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return the unit vectors as a matrix, truncated or zero-padded to `dimension` columns."""
    rows, cols, values = _normalize_components(vectors)
    matrix = np.zeros((len(vectors), dimension + 1))
    matrix[rows, np.minimum(cols, dimension)] = values
    return matrix[:, :dimension]


def _hash_to_width(vectors: pa.Array, width: int) -> np.ndarray:
    """Return the unit vectors, applying signed feature hashing to components beyond `width`."""
    rows, cols, values = _normalize_components(vectors)
    overflow_idx = np.flatnonzero(cols >= width)
    values[overflow_idx] *= np.where(
        splitmix64(cols[overflow_idx].astype(np.uint64)) & 1, -1, 1
    )
    flat_idx = rows * width + cols % width
    return np.bincount(flat_idx, values, len(vectors) * width).reshape(-1, width)


def _make_bucket_udf(lsh: CrossPolytopeHash):
    chunk_size = max(_COMPONENTS_AT_ONCE // lsh.width, 1)

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        chunks = (
            vectors[i : i + chunk_size] for i in range(0, len(vectors), chunk_size)
        )
        keys = np.concatenate(
            [lsh.buckets(_hash_to_width(chunk, lsh.width)) for chunk in chunks]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys[0].size, keys.ravel()
        )

    return F.arrow_udf(compute_buckets, "array<long>")


def _compute_hot_bucket_centroids(
    df: DataFrame, dimension: int, max_buckets: int
) -> np.ndarray:
    """Return the unit-length centroids of the largest primary (``home``) buckets."""
    is_hot = F.col("count") > HOT_KEY_ROWS.of(df.sparkSession) / 4
    hot_buckets_df = df.groupBy("home").count().where(is_hot)
    hot_buckets_df = hot_buckets_df.orderBy(F.desc("count"), "home").limit(max_buckets)
    exploded_df = df.join(F.broadcast(hot_buckets_df), "home").selectExpr(
        "home",
        "greatest(array_max(vector), -array_min(vector)) AS scale",
        "posexplode(vector)",
    )
    by_position = exploded_df.where(F.col("pos") < dimension).groupBy("home", "pos")
    means = by_position.agg(F.expr("avg(col / scale) AS mean")).toArrow()
    bucket_keys, rows = np.unique(means["home"].to_numpy(), return_inverse=True)
    centroids = np.zeros((len(bucket_keys), dimension))
    centroids[rows, means["pos"].to_numpy()] = means["mean"].to_numpy()
    return normalize_rows(centroids[centroids.any(axis=1)])


def _assign_clique_labels(
    hashed_df: DataFrame, centroids: np.ndarray, cosine: float
) -> DataFrame:
    """Replace each vector with a ``label`` shared only by vectors known to be near-duplicates.

    ``label_size`` is the number of vectors with that label.
    """
    other_cols = [name for name in hashed_df.columns if name != "vector"]
    if not len(centroids):
        return materialize(
            hashed_df.selectExpr(*other_cols, "id AS label", "copies AS label_size")
        )
    half_angle_cosine = math.sqrt((1 + cosine) / 2) + 1e-9

    def assign_clique(vectors: pa.Array) -> pa.Array:
        is_near = (
            _to_unit_matrix(vectors, centroids.shape[1]) @ centroids.T
            >= half_angle_cosine
        )
        return pa.array(is_near.argmax(axis=1), mask=~is_near.any(axis=1))

    clique = F.arrow_udf(assign_clique, "long")("vector")
    assigned_df = materialize(hashed_df.select(*other_cols, clique.alias("clique")))
    by_clique = assigned_df.where("clique IS NOT NULL").groupBy("clique")
    cliques_df = materialize(
        by_clique.agg(F.min("id").alias("first"), F.sum("copies").alias("size"))
    )
    return assigned_df.join(F.broadcast(cliques_df), "clique", "left").selectExpr(
        *other_cols,
        "coalesce(first, id) AS label",
        "coalesce(size, copies) AS label_size",
    )


def _assign_candidate_tiles(labelled_df: DataFrame, n_probes: int) -> DataFrame:
    """Return ``id``, ``label`` and ``block`` for each tile in which a vector has candidates.

    Nearly all buckets hold one or two vectors and form a single tile. Only hot buckets are split.
    """
    hot_threshold = HOT_KEY_ROWS.of(labelled_df.sparkSession)
    probes_df = labelled_df.selectExpr(
        "id", "label", "posexplode(buckets) AS (nth, bucket)"
    )
    probes_df = probes_df.withColumn("is_indexed", F.col("nth") % n_probes == 0).drop(
        "nth"
    )
    hot_buckets_df = (
        probes_df.groupBy("bucket").count().where(F.col("count") > hot_threshold)
    )
    probes_df = lookup(probes_df, hot_buckets_df, ["bucket"], "left")

    bucket_window = Window.partitionBy("bucket")
    has_multiple_labels = F.min("label").over(bucket_window) < F.max("label").over(
        bucket_window
    )
    single_tile_df = (
        probes_df.where("count IS NULL")
        .withColumn(
            "has_company", has_multiple_labels & F.max("is_indexed").over(bucket_window)
        )
        .where("has_company")
        .withColumns(dict.fromkeys(["block", "low_block", "high_block"], F.lit(0)))
    )
    hot_df = materialize(
        probes_df.where("count IS NOT NULL").withColumn("weight", F.lit(1))
    )
    columns = "id", "label", "block", *_TILE
    return single_tile_df.select(*columns).union(
        assign_tiles(hot_df, hot_threshold).select(*columns)
    )


def _find_cross_label_links(
    candidates_df: DataFrame, lsh: CrossPolytopeHash, cosine: float, dimension: int
) -> DataFrame:
    """Return ``(id, n_links, root)`` for each tile in which a vector links to another label."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_group(batches, _TILE):
            unit_vectors = _to_unit_matrix(batch["vector"], dimension)
            yield _verify_tiles(batch, unit_vectors, bounds, lsh, cosine)

    partitioned_df = candidates_df.repartition(*_TILE).sortWithinPartitions(*_TILE)
    return partitioned_df.mapInArrow(
        verify_partition, ", ".join(f"{name} long" for name in _LINKS)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches that never split a group, with group offsets. Input must be sorted by `keys`."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = np.unique(
            np.concatenate([find_run_offsets(rows[key].to_numpy()) for key in keys])
        )
        if len(bounds) > 2:
            yield rows[: bounds[-2]], bounds[:-1]
        pending = [rows[bounds[-2] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _verify_tiles(
    batch: pa.RecordBatch,
    unit_vectors: np.ndarray,
    bounds: np.ndarray,
    lsh: CrossPolytopeHash,
    cosine: float,
) -> pa.RecordBatch:
    """Compare vectors pairwise within each tile. Consecutive `bounds` delimit the tiles."""
    columns = "id", "label", "copies", "block", *_TILE
    ids, labels, copies, block, bucket, low, high = (
        batch[name].to_numpy() for name in columns
    )
    max_dims = np.maximum.reduceat(
        batch["vector"].value_lengths().to_numpy(), bounds[:-1]
    )
    pairs = []
    for (start, stop), max_dim in zip(pairwise(bounds.tolist()), max_dims.tolist()):
        fits_matrix = max_dim <= unit_vectors.shape[1]
        tile = (
            unit_vectors[start:stop]
            if fits_matrix
            else _to_unit_matrix(batch["vector"][start:stop], max_dim)
        )
        pairs.append(start + np.argwhere(tile @ tile.T >= cosine))
    a, b = np.concatenate(pairs).T
    belongs_to_tile = block[a] + block[b] == low[a] + high[a]
    keep_mask = belongs_to_tile & (ids[a] < ids[b]) & (labels[a] != labels[b])
    a, b = a[keep_mask], b[keep_mask]

    # Rehashing the few linked vectors is cheaper than shuffling all their probes.
    if len(a):
        linked_idx, inverse_idx = np.unique([a, b], return_inverse=True)
        probes = lsh.buckets(
            _hash_to_width(batch["vector"].take(linked_idx), lsh.width)
        )
        keep_mask = _min_shared_bucket(probes, *inverse_idx) == bucket[a]
        a, b = np.concatenate([a[keep_mask], b[keep_mask]]), np.concatenate(
            [b[keep_mask], a[keep_mask]]
        )

    n_links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
    roots = ids[compute_component_labels(len(ids), a, b)]
    return pa.record_batch(
        [column[n_links > 0] for column in (ids, n_links, roots)], names=_LINKS
    )


def _min_shared_bucket(probes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest bucket key in which each pair collides, so the pair is counted once."""
    min_key = np.full(len(a), np.iinfo(np.int64).max)
    for table in probes.transpose(1, 0, 2):
        for indexed, query in (a, b), (b, a):
            indexed_key = table[indexed, 0]
            collides = (table[query] == indexed_key[:, None]).any(axis=1)
            min_key = np.where(collides, np.minimum(min_key, indexed_key), min_key)
    return min_key
