"""Dimension loaders for the report stream.

The stream calls its loader once per micro-batch. Calling the readers directly
re-reads both tables every batch, so new sections and titles show up at once. For a
post table too large to read every few seconds, :class:`RefreshingDimensions` keeps a
persisted copy and reads the database again only after ``refresh_seconds``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

Loader = Callable[[SparkSession], tuple[DataFrame, DataFrame]]


class RefreshingDimensions:
    """A loader that reuses its last (sections, posts) until ``refresh_seconds`` have passed."""

    def __init__(self, load: Loader, refresh_seconds: float, clock: Callable[[], float] = time.monotonic):
        self.load = load
        self.refresh_seconds = refresh_seconds
        self.clock = clock
        self._cached: tuple[DataFrame, DataFrame] | None = None
        self._loaded_at = 0.0

    def __call__(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        now = self.clock()
        if self._cached is None or now - self._loaded_at >= self.refresh_seconds:
            sections, posts = self.load(spark)
            fresh = (sections.persist(StorageLevel.MEMORY_AND_DISK), posts.persist(StorageLevel.MEMORY_AND_DISK))
            stale, self._cached, self._loaded_at = self._cached, fresh, now
            if stale is not None:
                for df in stale:
                    df.unpersist()
        return self._cached
