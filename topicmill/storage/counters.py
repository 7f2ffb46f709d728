"""Counter tables that are updated incrementally, one batch at a time."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.cluster.files import read_parquet
from topicmill.storage.commits import CommitLog

_PART_NAME = re.compile(r"tier-(\d+)-since-(\d+)")


class _CounterPart(NamedTuple):
    """Partial sums for the batches from ``since`` through the batch that wrote this part."""

    path: str
    tier: int
    since: int


class CounterTable:
    """Per-key sums with exactly-once batch updates. Batch ids must be increasing.

    Each batch writes its deltas as a part, and parts are summed on read. Whenever a tier reaches
    ``fan_in`` parts, they are compacted into one part in the next tier, so both the part count and
    write amplification grow logarithmically with the number of batches. Negative deltas decrement
    the counters. Keys whose counters are all 0 are dropped unless ``keep_zeros`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        counters: Sequence[str],
        fan_in: int = 8,
        keep_zeros: bool = False,
    ):
        self.spark = spark
        self.commits = CommitLog(spark, path, "batch_id")
        self.keys = StructType.fromDDL(keys).fieldNames()
        self.counters = list(counters)
        self.schema = ", ".join([keys, *(f"{name} bigint" for name in counters)])
        self.fan_in = fan_in
        self.keep_zeros = keep_zeros

    def __contains__(self, batch_id: int) -> bool:
        latest = self.commits.latest()
        return latest is not None and batch_id <= latest

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Apply a batch's deltas, unless this batch or a later one is already committed."""
        if batch_id in self:
            return
        parts = self._parts(batch_id)
        # Retain the parts this batch compacts until the next batch, in case this one is replayed.
        self.commits.retire(keep=parts)

        candidates, to_compact, tier = list(parts.values()), [], 0
        while (
            len(tier_parts := [p for p in candidates if p.tier == tier])
            >= self.fan_in - 1
        ):
            to_compact += tier_parts
            tier += 1
        first_batch_id = min((part.since for part in to_compact), default=batch_id)
        df = deltas.to(StructType.fromDDL(self.schema))
        if to_compact:
            df = df.union(self._rows(to_compact))
        with self.commits.commit(batch_id) as staging_dir:
            self._summed(df).write.parquet(
                f"{staging_dir}/tier-{tier}-since-{first_batch_id}"
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the per-key sums, optionally only over batch ids below ``before``."""
        return self._summed(self.entries(before))

    def entries(self, before: int | None = None) -> DataFrame:
        """Return the partial sums, for callers that run their own aggregation."""
        return self._rows(self._parts(before).values())

    def matching(
        self, key_df: DataFrame, on: str | Column, before: int | None = None
    ) -> DataFrame:
        """Return the sums for keys matching ``key_df``, filtering before aggregation."""
        return self._summed(self.entries(before).join(key_df, on, "left_semi"))

    def negated(self, df: DataFrame) -> DataFrame:
        """Negate the counter columns to produce deltas that retract ``df``."""
        return df.withColumns({name: -F.col(name) for name in self.counters})

    def _summed(self, entries: DataFrame) -> DataFrame:
        sums = entries.groupBy(*self.keys).agg(
            *(F.sum(c).alias(c) for c in self.counters)
        )
        if self.keep_zeros:
            return sums
        return sums.filter(" OR ".join(f"{name} != 0" for name in self.counters))

    def _rows(self, parts: Iterable[_CounterPart]) -> DataFrame:
        return read_parquet(self.spark, self.schema, [part.path for part in parts])

    def _parts(self, before: int | None) -> dict[int, _CounterPart]:
        """Return the parts covering each batch below ``before`` exactly once, keyed by batch id."""
        parts, min_covered_id = {}, math.inf
        for batch_id in reversed(self.commits.numbers(before)):
            if batch_id < min_covered_id:
                path = self.commits.path(batch_id)
                (match,) = filter(
                    None, map(_PART_NAME.fullmatch, self.commits.files.names(path))
                )
                parts[batch_id] = _CounterPart(
                    f"{path}/{match[0]}", int(match[1]), int(match[2])
                )
                min_covered_id = parts[batch_id].since
        return parts
