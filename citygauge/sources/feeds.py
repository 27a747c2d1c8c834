"""Streaming sources: plain files, or the commits of a table written by another job."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], DataFrame]


class Feed(NamedTuple):
    """A stream of rows, or of references that `fetch` resolves to rows in each micro-batch."""

    stream: DataFrame
    fetch: Transform | None = None

    def rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the data rows of a micro-batch, resolving references if needed."""
        return self.fetch(batch_df) if self.fetch else batch_df

    def then(self, transform: Transform) -> Feed:
        """Apply a row-wise `transform` where its filters can be pushed down to the scan."""
        if self.fetch is None:
            return Feed(transform(self.stream))
        return Feed(self.stream, lambda batch_df: transform(self.fetch(batch_df)))


def union_feeds(*feeds: Feed) -> Feed:
    """Union feeds by column name, filling missing columns with null. Each keeps its own offsets."""
    if not any(feed.fetch for feed in feeds):
        return Feed(_union(feed.stream for feed in feeds))
    feeds_by_name = {f"feed_{index}": feed for index, feed in enumerate(feeds)}

    def fetch(batch_df: DataFrame) -> DataFrame:
        return _union(
            feed.rows(batch_df.where(f"{name} IS NOT NULL").select(f"{name}.*"))
            for name, feed in feeds_by_name.items()
        )

    return Feed(
        _union(
            feeds_by_name[name].stream.selectExpr(f"struct(*) {name}")
            for name in feeds_by_name
        ),
        fetch,
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
