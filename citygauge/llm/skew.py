"""Skew-resistant joins and pairwise comparisons for data with hot keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygauge.operators.components import connected_components
from citygauge.session import materialize
from citygauge.settings import Setting

# Maximum size of a table that `lookup` broadcasts, measured as serialised JSON.
MAX_LOOKUP_BYTES = Setting("spark.citygauge.llm.maxLookupBytes", 8 << 20)

# Keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = Setting("spark.citygauge.llm.hotKeyRows", 128)

# Maximum edges for single-task connected components; larger graphs use distributed contraction.
MAX_TASK_LINKS = Setting("spark.citygauge.llm.maxTaskLinks", 1 << 20)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` (one row per key), broadcasting if its measured size is small."""
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_LOOKUP_BYTES.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join `df` to `lookup_df` (one row per key), salting the hot keys.

    Only the hottest keys, four per shuffle partition, are salted: any other key holds less than a
    quarter of a partition. Pass `keys_df` to detect them from a cheaper source of the same keys.
    """
    spark, keys = df.sparkSession, list(keys)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts_col = unique_column_name("salts", df, lookup_df)
    salt_col = unique_column_name("salt", df, lookup_df)
    required_salts = F.least(
        F.ceil(F.col("count") / HOT_KEY_ROWS.of(spark)), F.lit(4 * n_partitions)
    )
    key_counts = (
        (df if keys_df is None else keys_df)
        .groupBy(keys)
        .count()
        .where(required_salts > 1)
    )
    top_keys = key_counts.orderBy(F.desc("count"), *keys).limit(4 * n_partitions)
    hot_keys = F.broadcast(
        materialize(top_keys.select(*keys, required_salts.alias(n_salts_col)))
    )

    n_salts = F.coalesce(n_salts_col, F.lit(1))
    hash_cols = [
        quoted_col(name) for name, dtype in df.dtypes if dtype in ("bigint", "string")
    ]
    salted = df.join(hot_keys, keys, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(*hash_cols), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = lookup_df.join(hot_keys, keys, "left").withColumn(salt_col, all_salts)
    return (
        salted.drop(n_salts_col)
        .join(replicated.drop(n_salts_col).hint("merge"), [*keys, salt_col], how)
        .drop(salt_col)
    )


def join_key_summary(df: DataFrame, key: str, summary: Column) -> DataFrame:
    """Add the per-`key` aggregate `summary` as ``summary``, dropping keys where it is null.

    Rows are salted by ``id``, and each summary is replicated to the salts that its key uses.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(4 * n_partitions)))
    summaries = salted.groupBy(key).agg(
        summary.alias("summary"), F.collect_set("salt").alias("salt")
    )
    replicated = summaries.where("summary IS NOT NULL").withColumn(
        "salt", F.explode("salt")
    )
    return salted.join(replicated.hint("merge"), [key, "salt"]).drop("salt")


def assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Assign bucketed `entries` to tiles of bounded size for pairwise comparison.

    Each entry has an ``id``, a ``bucket``, a ``label``, a ``weight`` and an ``is_indexed`` flag.
    Entries with the same label need no comparison, so buckets with a single label or no indexed
    entry are dropped. The rest are split into blocks with a total weight of about `block_size`. A
    tile is a pair of blocks, ``low_block <= high_block``, from one bucket. In an oversized bucket,
    the heaviest label gets dedicated blocks that aren't paired with each other, so a very large
    group costs only its comparisons with other labels.

    Two entries with different labels are compared once, in the tile formed by their ``block``s.
    """
    buckets = (
        entries.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("n"), F.max("is_indexed").alias("is_indexed"))
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("n"),
            F.max(F.struct("n", "label")).alias("top"),
            F.max("is_indexed").alias("is_indexed"),
        )
        .where("is_indexed AND top.n < n")
        .selectExpr(
            "bucket",
            f"IF(n > {block_size}, top.label, NULL) AS top_label",
            f"IF(n > {block_size}, ceil(top.n / {block_size}), 0) AS top_blocks",
            f"ceil((n - top.n) / {block_size}) AS mixed_blocks",
        )
    )
    block_expr = """IF(label = top_label, mixed_blocks + pmod(xxhash64(id), top_blocks),
                  pmod(xxhash64(id), mixed_blocks))"""
    partners_expr = (
        "sequence(0, mixed_blocks + IF(block < mixed_blocks, top_blocks, 0) - 1)"
    )
    return (
        lookup(entries, buckets, ["bucket"])
        .withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.explode(F.expr(partners_expr)))
        .select(
            *entries.columns,
            "block",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
        )
    )


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, label)`` for each id in ``a`` and ``b``, labelled by its component's min id."""
    edges = materialize(edges.select("a", "b"))
    if edges.count() <= MAX_TASK_LINKS.of(edges.sparkSession):
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_partition_components, "id long, label long"
            )
        )
    components = materialize(connected_components(edges))
    labels = components.groupBy("component").agg(F.min("node").alias("label"))
    return materialize(
        lookup(components, labels, ["component"]).selectExpr("node AS id", "label")
    )


def compute_component_labels(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0, 1, ... with the minimum node in their component, given `src`-`dst` edges."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        ids, (src, dst) = np.unique(np.hstack(edges), return_inverse=True)
        yield pa.record_batch(
            {"id": ids, "label": ids[compute_component_labels(len(ids), src, dst)]}
        )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to `name` until it doesn't collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_col(name: str) -> Column:
    """Return the top-level column `name`, quoted so that dots and backticks are literal."""
    return F.col("`" + name.replace("`", "``") + "`")
